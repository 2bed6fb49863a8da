"""Sales jobs: each takes a Spark session and a folder of landed tables and returns its result.

Jobs that the sales team runs as steps of its pipeline (cleaning, the analysis table, the export
and the quarantine) write their tables under the session's shared checkpoint folder and return
what they wrote; reports build one plan from the valuations and return it lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sandgrid import schemas
from sandgrid.jobs.sqlparts import (
    CLEAN_SALES_COLUMNS,
    SALES_WITH,
    SCOPED_CTE,
    SUB_TYPE_LIST,
    VALUATIONS_CTE,
    clean_sales_cte,
)
from sandgrid.functions.dates import date_form_sql, parse_date_sql
from sandgrid.functions.text import clean_text_sql
from sandgrid.operators.profile import null_counts
from sandgrid.plans import price_checks
from sandgrid.plans import sales as plan
from sandgrid.plans import sales_reports as reports
from sandgrid.session import new_run_dir, table_path
from sandgrid.sources import sinks
from sandgrid.sources.csv_ingest import landed_table, read_typed_csv
from sandgrid.sources.tables import read_valuations, read_valuations_raw


def _valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_valuations(spark, table_path(source_dir, "valuations"))


def _analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.prepare_sales(plan.clean_sales_with_date(_valuations(spark, source_dir)))


def _analysis_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.analysis_with_month(plan.clean_sales_with_date(_valuations(spark, source_dir)))


def run_sales_cleaning(
    spark: SparkSession, valuations_path: str, out_dir: str, quarantine: bool = False, multi_line: bool = True
) -> dict[str, str]:
    """The sales-cleaning run: cleaned sales and the incomplete-sales side report.

    Both are written under ``out_dir`` (``clean_sales``, ``incomplete_sales``), each replacing its
    earlier output; with ``quarantine`` the dropped rows go to ``sales_rejects`` beside them.
    ``valuations_path`` is a Parquet table or a headed ``.csv`` export; one without line breaks inside
    fields is read faster with ``multi_line=False``. Returns the paths written.
    """
    valuations_path = landed_table(spark, valuations_path, schemas.VALUATIONS, out_dir, multi_line)
    valuations = read_valuations(spark, valuations_path)
    dated = plan.with_parsed_dates(plan.scope_sales(valuations))
    paths = {"clean_sales": f"{out_dir}/clean_sales", "incomplete_sales": f"{out_dir}/incomplete_sales"}
    clean = plan.finish_sales(dated).select(*[f.name for f in schemas.CLEAN_SALES.fields])
    sinks.replace_table(clean, paths["clean_sales"])
    sinks.replace_table(plan.incomplete_sales(dated), paths["incomplete_sales"])
    if quarantine:
        paths["sales_rejects"] = run_sales_quarantine(spark, valuations_path, out_dir)
    return paths


def run_sales_pipeline(spark: SparkSession, valuations_path: str, out_dir: str, multi_line: bool = True) -> dict[str, str]:
    """The whole sales flow: cleaning with side report and quarantine, then the price trends."""
    paths = run_sales_cleaning(spark, valuations_path, out_dir, quarantine=True, multi_line=multi_line)
    paths.update(run_price_trends(spark, paths["clean_sales"], out_dir))
    return paths


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned USD sales, as written by the sales-cleaning run."""
    out = new_run_dir(spark, "clean_sales")
    paths = run_sales_cleaning(spark, table_path(source_dir, "valuations"), out)
    return sinks.read_table(spark, paths["clean_sales"], schemas.CLEAN_SALES)


CLEAN_SALES_SQL = f"{SALES_WITH} SELECT {CLEAN_SALES_COLUMNS} FROM clean"


def incomplete_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope valuations not yet completed, in AED with raw text."""
    dated = plan.with_parsed_dates(plan.scope_sales(_valuations(spark, source_dir)))
    return plan.incomplete_sales(dated)


INCOMPLETE_SALES_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE} SELECT procedure_id, strftime(d, '%m/%d/%Y') AS instance_date, "
    "area_id, area_name_en, property_type_en, property_sub_type_en, row_status_code, procedure_area, "
    "actual_area, actual_worth, project_name_en FROM scoped WHERE row_status_code IN ('COMMITTED', 'ENTERED')"
)


def run_price_trends(spark: SparkSession, clean_path: str, out_dir: str) -> dict[str, str]:
    """The price-trend run over saved cleaned sales: the analysis table and two yearly average reports."""
    analysis = plan.prepare_sales(sinks.read_table(spark, clean_path, schemas.CLEAN_SALES))
    paths = {
        "sales_data": f"{out_dir}/sales_data",
        "avg_price_by_year_subtype": f"{out_dir}/avg_price_by_year_subtype",
        "avg_price_by_year_area": f"{out_dir}/avg_price_by_year_area",
    }
    sinks.replace_table(analysis, paths["sales_data"])
    saved = sinks.read_table(spark, paths["sales_data"], schemas.SALES_ANALYSIS)
    sinks.replace_table(reports.avg_price_by_year_subtype(saved), paths["avg_price_by_year_subtype"])
    sinks.replace_table(reports.avg_price_by_year_area(saved), paths["avg_price_by_year_area"])
    return paths


def prepare_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis table (cleaned sales with ``year``), as written by the price-trend run."""
    out = new_run_dir(spark, "prepare_sales")
    cleaned = run_sales_cleaning(spark, table_path(source_dir, "valuations"), out)
    paths = run_price_trends(spark, cleaned["clean_sales"], out)
    return sinks.read_table(spark, paths["sales_data"], schemas.SALES_ANALYSIS)


PREPARE_SALES_SQL = (
    f"{SALES_WITH} SELECT procedure_id, year, instance_date, area_id, area_name_en, property_type_en, "
    "property_sub_type_en, row_status_code, procedure_area, actual_area, actual_worth, project_name_en, "
    "worth_per_sqft FROM analysis"
)


def avg_price_by_year_subtype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean USD sale worth per calendar year and property sub-type, the price-trend view by product."""
    return reports.avg_price_by_year_subtype(_analysis(spark, source_dir))


AVG_PRICE_BY_YEAR_SUBTYPE_SQL = (
    f"{SALES_WITH} SELECT year, property_sub_type_en, avg(actual_worth) AS average_sales_price "
    "FROM analysis GROUP BY year, property_sub_type_en"
)


def avg_price_by_year_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean USD sale worth per calendar year and cleaned district, the price-trend view by place."""
    return reports.avg_price_by_year_area(_analysis(spark, source_dir))


AVG_PRICE_BY_YEAR_AREA_SQL = (
    f"{SALES_WITH} SELECT year, area_name_en, avg(actual_worth) AS average_sales_price "
    "FROM analysis GROUP BY year, area_name_en"
)


def sales_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of raw types, sub-types and statuses at the two scoping stages, to check what scoping removes."""
    return plan.category_profile(_valuations(spark, source_dir))


SALES_CATEGORY_PROFILE_SQL = (
    "WITH nl AS (SELECT * FROM valuations WHERE property_type_en IS DISTINCT FROM 'Land'), "
    f"sc AS (SELECT * FROM nl WHERE property_sub_type_en IN ({SUB_TYPE_LIST})) "
    "SELECT 'no_land' AS stage, 'property_type_en' AS column_name, property_type_en AS value, count(*) AS rows_count "
    "FROM nl WHERE property_type_en IS NOT NULL GROUP BY 3 "
    "UNION ALL SELECT 'no_land', 'property_sub_type_en', property_sub_type_en, count(*) FROM nl "
    "WHERE property_sub_type_en IS NOT NULL GROUP BY 3 "
    "UNION ALL SELECT 'in_scope', 'property_sub_type_en', property_sub_type_en, count(*) FROM sc GROUP BY 3 "
    "UNION ALL SELECT 'in_scope', 'row_status_code', row_status_code, count(*) FROM sc "
    "WHERE row_status_code IS NOT NULL GROUP BY 3"
)


def sales_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales with their row labels, written as a headed CSV and read back."""
    out = new_run_dir(spark, "sales_csv_export")
    path = export_sales_csv(spark, table_path(source_dir, "valuations"), f"{out}/clean_sales_export")
    schema = T.StructType([T.StructField("row_label", T.LongType())] + schemas.CLEAN_SALES.fields)
    return sinks.read_csv(spark, path, schema)


def export_sales_csv(spark: SparkSession, valuations_path: str, path: str) -> str:
    """Write the labelled cleaned-sales CSV folder at ``path``; returns ``path``."""
    labelled = plan.label_rows_before_null_removal(read_valuations(spark, valuations_path))
    sinks.write_labelled_csv(labelled, path, "row_label")
    return path


def sales_trends_from_export(spark: SparkSession, export_path: str, out_dir: str, multi_line: bool = True) -> DataFrame:
    """Yearly average prices per sub-type and per district, from a registry CSV export by way of the saved cleaned sales.

    The export is ingested with its unparsable records in quarantine, the cleaned sales are saved as a
    labelled CSV, and the report reads that file. Names that read as missing values form a group of their own.
    """
    landed = landed_table(spark, export_path, schemas.VALUATIONS, out_dir, multi_line)
    saved = export_sales_csv(spark, landed, f"{out_dir}/clean_sales_export")
    schema = T.StructType([T.StructField("row_label", T.LongType())] + schemas.CLEAN_SALES.fields)
    clean, _ = read_typed_csv(spark, saved, schema, multi_line=multi_line)
    return reports.yearly_prices_by_grouping(plan.prepare_sales(clean))


SALES_CSV_EXPORT_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, labelled AS (SELECT *, row_number() OVER (ORDER BY procedure_id) "
    f"AS row_label FROM scoped), {clean_sales_cte('clean', 'labelled', 'row_label, ')} "
    f"SELECT row_label, {CLEAN_SALES_COLUMNS} FROM clean"
)


def sales_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every raw valuations column (NaN counts as null)."""
    return null_counts(read_valuations_raw(spark, table_path(source_dir, "valuations")))


SALES_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
    + ") AS null_count FROM valuations"
    for f in schemas.VALUATIONS.fields
)


def instance_date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation dates counted by the text form they arrive in, showing what date parsing recovers or loses."""
    return plan.date_format_audit(_valuations(spark, source_dir))


INSTANCE_DATE_FORMAT_AUDIT_SQL = (
    f"SELECT {date_form_sql('instance_date')} AS form, count(*) AS rows_count, "
    f"min({parse_date_sql('instance_date')}) AS first_date, max({parse_date_sql('instance_date')}) AS last_date "
    "FROM valuations GROUP BY 1"
)


def area_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw district spelling with its cleaned name, row count and district ids, to review text standardisation."""
    return plan.area_name_variants(_valuations(spark, source_dir))


AREA_NAME_VARIANTS_SQL = (
    f"SELECT area_name_en AS raw_name, {clean_text_sql('area_name_en')} AS clean_name, count(*) AS rows_count, "
    "count(DISTINCT area_id) AS area_ids FROM valuations WHERE area_name_en IS NOT NULL GROUP BY area_name_en"
)


def run_sales_quarantine(spark: SparkSession, valuations_path: str, out_dir: str) -> str:
    """Write every valuation the cleaning drops, with its reason, next to the cleaned sales."""
    rejects = plan.sales_rejects(read_valuations_raw(spark, valuations_path))
    path = f"{out_dir}/sales_rejects"
    sinks.replace_table(rejects, path)
    return path


def sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantined valuations of one cleaning run, read back."""
    out = new_run_dir(spark, "sales_rejects")
    path = run_sales_quarantine(spark, table_path(source_dir, "valuations"), out)
    schema = T.StructType([T.StructField("reason", T.StringType())] + schemas.VALUATIONS.fields)
    return sinks.read_table(spark, path, schema)


SALES_REJECTS_SQL = (
    "WITH r AS (SELECT CASE WHEN property_type_en IS NOT DISTINCT FROM 'Land' THEN 'land' "
    f"WHEN property_sub_type_en IS NULL OR property_sub_type_en NOT IN ({SUB_TYPE_LIST}) THEN 'sub_type' "
    f"WHEN {parse_date_sql('instance_date')} IS NULL THEN 'date' "
    "WHEN actual_worth IS NULL OR isnan(actual_worth) THEN 'worth' "
    "WHEN property_type_en IS NULL THEN 'type' WHEN area_name_en IS NULL THEN 'area_name' END AS reason, * "
    "FROM valuations) SELECT * FROM r WHERE reason IS NOT NULL"
)


def redelivered_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure ids delivered more than once, with the number of copies and whether they are identical."""
    return plan.redelivered(read_valuations_raw(spark, table_path(source_dir, "valuations")))


REDELIVERED_VALUATIONS_SQL = (
    "SELECT procedure_id, count(*) AS copies, count(DISTINCT (instance_date, area_id, area_name_en, "
    "property_type_en, property_sub_type_en, row_status_code, procedure_area, actual_area, actual_worth, "
    "project_name_en)) = 1 AS identical FROM valuations GROUP BY procedure_id HAVING count(*) > 1"
)


def avg_worth_per_sqft_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean USD worth per square foot per district and year over cleaned sales."""
    return reports.avg_worth_per_sqft_by_area_year(_analysis(spark, source_dir))


AVG_WORTH_PER_SQFT_BY_AREA_YEAR_SQL = (
    f"{SALES_WITH} SELECT year, area_name_en, count(*) AS sales_count, avg(worth_per_sqft) AS avg_worth_per_sqft "
    "FROM analysis WHERE worth_per_sqft IS NOT NULL GROUP BY year, area_name_en"
)


def median_worth_per_sqft_by_subtype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median USD worth per square foot per sub-type and year, by distributed ranking."""
    return reports.median_worth_per_sqft_by_subtype(_analysis(spark, source_dir))


MEDIAN_WORTH_PER_SQFT_BY_SUBTYPE_SQL = (
    f"{SALES_WITH} SELECT year, property_sub_type_en, count(*) AS sales_count, "
    "median(worth_per_sqft) AS median_worth_per_sqft FROM analysis WHERE worth_per_sqft IS NOT NULL "
    "GROUP BY year, property_sub_type_en"
)


def yoy_price_change_by_subtype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of the mean USD worth per sub-type (the previous year must exist)."""
    averages = reports.avg_price_by_year_subtype(_analysis(spark, source_dir))
    return reports.yoy_price_change_by_subtype(averages)


YOY_PRICE_CHANGE_BY_SUBTYPE_SQL = (
    f"{SALES_WITH}, a AS (SELECT year, property_sub_type_en, avg(actual_worth) AS average_sales_price "
    "FROM analysis GROUP BY 1, 2) SELECT a.year, a.property_sub_type_en, a.average_sales_price, "
    "p.average_sales_price AS previous_average, "
    "100.0 * (a.average_sales_price / p.average_sales_price - 1) AS yoy_pct FROM a LEFT JOIN a p "
    "ON p.property_sub_type_en = a.property_sub_type_en AND p.year = a.year - 1"
)


def top_areas_by_sales_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten districts with the most cleaned sales in each year, with their USD totals."""
    return reports.top_areas_by_sales_per_year(_analysis(spark, source_dir))


TOP_AREAS_BY_SALES_PER_YEAR_SQL = (
    f"{SALES_WITH}, c AS (SELECT year, area_name_en, count(*) AS sales_count, sum(actual_worth) AS total_worth "
    "FROM analysis GROUP BY 1, 2), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY "
    "sales_count DESC, area_name_en COLLATE C ASC) AS INTEGER) AS rank FROM c) "
    "SELECT year, rank, area_name_en, sales_count, total_worth FROM r WHERE rank <= 10"
)


def area_monthly_sales_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and USD total per cleaned district and calendar month."""
    return reports.area_monthly_sales_volume(_analysis_month(spark, source_dir))


AREA_MONTHLY_SALES_VOLUME_SQL = (
    f"{SALES_WITH} SELECT area_name_en, month, count(*) AS sales_count, sum(actual_worth) AS total_worth "
    "FROM analysis GROUP BY 1, 2"
)


def subtype_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each sub-type among the cleaned sales of each year."""
    return reports.subtype_mix_by_year(_analysis(spark, source_dir))


SUBTYPE_MIX_BY_YEAR_SQL = (
    f"{SALES_WITH}, c AS (SELECT year, property_sub_type_en, count(*) AS sales_count FROM analysis GROUP BY 1, 2) "
    "SELECT year, property_sub_type_en, sales_count, "
    "sales_count / sum(sales_count) OVER (PARTITION BY year) AS share FROM c"
)


def sales_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales per year in fixed USD price bands."""
    return reports.sales_price_bands(_analysis(spark, source_dir))


SALES_PRICE_BANDS_SQL = (
    f"{SALES_WITH} SELECT year, CASE WHEN actual_worth >= 5000000 THEN '5m_plus' "
    "WHEN actual_worth >= 2000000 THEN '2m_5m' WHEN actual_worth >= 1000000 THEN '1m_2m' "
    "WHEN actual_worth >= 500000 THEN '500k_1m' WHEN actual_worth >= 250000 THEN '250k_500k' "
    "ELSE 'under_250k' END AS band, count(*) AS sales_count FROM analysis GROUP BY 1, 2"
)


def sales_area_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale counts and mean USD worth per district and year, per district, and overall."""
    return reports.sales_area_year_rollup(_analysis(spark, source_dir))


SALES_AREA_YEAR_ROLLUP_SQL = (
    f"{SALES_WITH} SELECT CAST(CASE grouping(area_name_en, year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END "
    "AS INTEGER) AS level, area_name_en, year, count(*) AS sales_count, avg(actual_worth) AS avg_worth "
    "FROM analysis GROUP BY ROLLUP (area_name_en, year)"
)


def mix_adjusted_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sale price index that a changing mix of districts and sub-types doesn't move."""
    return price_checks.mix_adjusted_price_index(_analysis(spark, source_dir))


MIX_ADJUSTED_PRICE_INDEX_SQL = (
    f"{SALES_WITH.replace('WITH ', 'WITH RECURSIVE ', 1)}, strata AS (SELECT year, area_name_en AS area, "
    "property_sub_type_en AS kind, median(worth_per_sqft) AS price, count(*) AS n FROM analysis WHERE worth_per_sqft > 0 "
    "GROUP BY 1, 2, 3), years AS (SELECT year, CAST(sum(n) AS BIGINT) AS sales, lag(year) OVER (ORDER BY year) AS earlier, "
    "row_number() OVER (ORDER BY year) AS i FROM strata GROUP BY 1), "
    "links AS (SELECT y.i, count(b.price) AS matched, "
    "exp(sum((a.n + b.n) * ln(a.price / b.price)) / sum(a.n + b.n)) AS link FROM years y JOIN strata a ON a.year = y.year "
    "LEFT JOIN strata b ON b.year = y.earlier AND b.area = a.area AND b.kind = a.kind GROUP BY 1), "
    "chain AS (SELECT CAST(1 AS BIGINT) AS i, CAST(100 AS DOUBLE) AS price_index UNION ALL "
    "SELECT links.i, coalesce(price_index * link, 100) FROM chain JOIN links ON links.i = chain.i + 1) "
    "SELECT year, sales, CASE WHEN earlier IS NOT NULL THEN matched END AS matched_strata, price_index "
    "FROM years JOIN links USING (i) JOIN chain USING (i)"
)


def sales_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales whose worth per square foot is far from that of their peers."""
    return price_checks.sales_price_outliers(_analysis(spark, source_dir))


SALES_PRICE_OUTLIERS_SQL = (
    f"{SALES_WITH}, s AS (SELECT *, CASE WHEN actual_area <> 0 THEN actual_worth / actual_area WHEN actual_area = 0 "
    "AND actual_worth > 0 THEN CAST('inf' AS DOUBLE) WHEN actual_area = 0 AND actual_worth < 0 THEN CAST('-inf' AS DOUBLE) END "
    "AS psf FROM analysis), q AS (SELECT year, area_name_en, property_sub_type_en, quantile_cont(psf, 0.25) AS q1, "
    "quantile_cont(psf, 0.75) AS q3 FROM s WHERE isfinite(psf) GROUP BY 1, 2, 3) "
    "SELECT procedure_id, year, area_name_en, property_sub_type_en, actual_area, actual_worth, psf AS worth_per_sqft, "
    "q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit FROM s LEFT JOIN q "
    "USING (year, area_name_en, property_sub_type_en) WHERE isinf(psf) OR psf < q1 - 3 * (q3 - q1) - 1e-9 * abs(q1 - 3 * (q3 - q1)) "
    "OR psf > q3 + 3 * (q3 - q1) + 1e-9 * abs(q3 + 3 * (q3 - q1))"
)


def approx_worth_quantiles_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of worth per square foot per district."""
    return reports.approx_worth_quantiles_by_area(_analysis(spark, source_dir))


def publish_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis table published with one partition folder per year, read back whole."""
    out = new_run_dir(spark, "publish_sales_by_year")
    path = publish_analysis(spark, table_path(source_dir, "valuations"), f"{out}/sales_by_year")
    return read_published(spark, path)


def publish_analysis(spark: SparkSession, valuations_path: str, path: str) -> str:
    """Publish the analysis table at ``path`` partitioned by year, replacing only its years."""
    analysis = plan.prepare_sales(plan.clean_sales_with_date(read_valuations(spark, valuations_path)))
    sinks.publish_partitioned(analysis, path, "year")
    return path


def read_published(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read the published analysis table, or one year of it (only that partition is scanned)."""
    df = sinks.read_partitioned(spark, path, schemas.SALES_ANALYSIS)
    return df if year is None else df.where(F.col("year") == year)
