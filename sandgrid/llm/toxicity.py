"""Score the toxicity of documents with a lexicon of abusive terms.

The lexicon holds known insults and the word stems that set labelled toxic documents apart from
clean ones. Misspelled terms count as well (:mod:`sandgrid.llm.lexicon`). The words around a term
tell quotation and report from abuse, and a logistic model of both amounts gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.llm.lexicon import Lexicon
from sandgrid.session import materialise, table_path

#: Insults known without labels: English, German, French, Spanish.
KNOWN_TERMS = """
asshole bastard bitch clown cretin disgusting dumbass fuck idiot imbecile loser moron pathetic retard scum shithead
stupid trash vermin wanker whore worthless
abschaum arschloch arschlöcher blödmann drecksau hurensohn hurensöhne idioten missgeburt schlampe schlampen trottel vollidiot vollidioten
wichser
abruti connard connasse crétin débile enculé ordure pourriture salaud salope
basura cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()
#: Words near a term that report it rather than use it.
REPORTING = frozenset(
    "said says called quote quoted quotes word words term insult slur wrote writes sagte nannte zitat wort "
    "dit appelé citation mot dijo llamó cita palabra".split()
)
QUOTE_MARKS = "\"“”„«»‘’"
#: Words on either side of a term that are searched for signs of quotation.
WINDOW = 6
QUOTED_WEIGHT = 0.2
#: A wrong letter may make another real word; swapped letters hardly ever do and count in full.
EDITED_WEIGHT = 0.7
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
STEM_LETTERS = (4, 12)
#: Share of clean documents among those with a stem, at most.
MAX_CLEAN = 0.05
#: Terms with fewer letters match with a wrong letter only if labelled clean documents show no such word.
SURE_LETTERS = 5
REJECT_SCORE = 0.7
#: Bias and slopes for abuse and quotation where there are no labels to fit.
DEFAULT_COEFFICIENTS = (-3.0, 6.0, -1.0)

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights, those matched without a wrong letter, with swaps only, as stems, and the fitted weights."""

    terms: dict[str, float]
    exact: frozenset[str]
    swapped: frozenset[str]
    stems: frozenset[str]
    coefficients: tuple[float, float, float]

    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, self.exact, self.swapped, self.stems)

    def score(self, features: np.ndarray) -> np.ndarray:
        bias, abuse, quoted = self.coefficients
        return 1 / (1 + np.exp(-np.clip(bias + abuse * features[:, 0] + quoted * features[:, 1], -30, 30)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def term_amounts(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """Weighted numbers of terms used as abuse and of terms quoted or reported, as log(1 + n)."""
    lowered = text.lower()
    found = lexicon.matches(_words(text))
    if not found:
        return 0.0, 0.0
    words = list(_WORD.finditer(lowered))
    amounts = [0.0, 0.0]
    for at, word in enumerate(words):
        if hit := found.get(word[0]):
            near = words[max(0, at - WINDOW) : at + WINDOW + 1]
            before, after = lowered[near[0].start() : word.start()], lowered[word.end() : near[-1].end() + 1]
            marked = any(m in before for m in QUOTE_MARKS) and any(m in after for m in QUOTE_MARKS)
            quoted = marked or any(n[0] in REPORTING for n in near)
            amounts[quoted] += lexicon.terms[hit[0]] * (EDITED_WEIGHT if hit[1] == 1 else 1.0)
    return math.log1p(amounts[0] + QUOTED_WEIGHT * amounts[1]), math.log1p(amounts[1])


def _amounts(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.array([term_amounts(text.as_py() or "", lexicon) for text in texts], float).reshape(-1, 2)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word stem, by label."""
    low, high = STEM_LETTERS
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = _words(text or "")
            counts[toxic].update({w[:n] for w in words for n in range(low, min(high, len(w)) + 1)})
    for toxic, found in enumerate(counts):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int64()), pa.array(list(found.values()), pa.int64())],
            ["stem", "toxic", "n"],
        )


def _marking_stems(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Stems that toxic documents hold too often, and clean ones too seldom, for chance.

    With a share ``p`` of toxic documents, ``a`` toxic ones among ``a + b`` arise by chance with a
    probability of about C(a + b, b) p^a. That must stay below one in all stems so frequent.
    """
    counts = materialise(
        sample.select("text", "toxic")
        .mapInArrow(_count_stems, "stem string, toxic long, n long")
        .groupBy("stem")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("a"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("b"))
        .filter("a + b >= 4"),
        "toxicity-stems",
    )
    total, share = counts.count(), toxic / (toxic + clean)
    often = counts.filter((F.col("a") >= 4) & (F.col("b") <= MAX_CLEAN * F.col("a"))).collect()
    unlikely = {
        r.stem: r.a
        for r in often
        if -r.a * math.log(share) - math.log(math.comb(r.a + r.b, r.b)) > math.log(total) + 1
    }
    longer: dict[str, str] = {}
    for stem in sorted(unlikely):
        longer[stem[:-1]] = max(longer.get(stem[:-1], stem), stem, key=lambda s: unlikely[s])
    candidates: dict[str, int] = {}
    for stem in unlikely:
        if stem[:-1] not in unlikely:
            # A longer stem that nearly all of these documents share says the same more exactly.
            while stem in longer and unlikely[longer[stem]] >= 0.95 * unlikely[stem]:
                stem = longer[stem]
            candidates[stem] = unlikely[stem]
    return _needed_stems(sample, candidates)


def _needed_stems(sample: DataFrame, candidates: dict[str, int]) -> list[str]:
    """Of ``candidates``, from frequent to rare, those in toxic documents without an earlier one.

    Copies of one toxic document share all their words; this keeps the words that make them toxic.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = frozenset(candidates)
        lexicon = Lexicon(dict.fromkeys(candidates, 1.0), exact=stems, stems=stems)
        for batch in batches:
            found = [sorted({hit[0] for hit in lexicon.matches(_words(text.as_py() or "")).values()}) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["stems"])

    documents: dict[str, set[int]] = {}
    for number, row in enumerate(sample.filter("toxic = 1").select("text").mapInArrow(held, "stems array<string>").collect()):
        for stem in row.stems:
            documents.setdefault(stem, set()).add(number)
    chosen, explained = [], set()
    for stem in sorted(documents, key=lambda s: (-candidates[s], s)):
        if len(documents[stem] - explained) >= 2:
            chosen.append(stem)
            explained |= documents[stem]
    return chosen


def _fit(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small penalty on the slopes."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(3), np.diag([1e-6, ridge, ridge])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return tuple(float(w) for w in weights)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn stems and weights from at most ``rows`` labelled documents outside the held-out third.

    Labels other than 0 and 1 don't count. Without both kinds of label the known terms and fixed
    weights are used.
    """
    known = labels.filter("toxic in (0, 1)").filter(~is_held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The limit bounds what is broadcast.
    sample = materialise(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    stems = _marking_stems(sample, toxic, clean) if toxic and clean else []
    terms = {term: 1.0 for term in [*KNOWN_TERMS, *stems]}
    # A known term is a whole word; only what the labels teach is the beginning of one.
    stems = [stem for stem in stems if stem not in KNOWN_TERMS]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, stems=frozenset(stems))
        for batch in batches:
            found = [sorted(set(lexicon.matches(_words(text.as_py() or "")).values())) for text in batch.column(0)]
            found = pa.array([[f"{edits}{term}" for term, edits in own] for own in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(1), found], ["toxic", "hits"])

    by_hit = sample.select("text", "toxic").mapInArrow(hits, "toxic long, hits array<string>").select("toxic", F.explode("hits").alias("hit"))
    uses = by_hit.groupBy("hit").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.count("*").alias("n")).collect()
    # Terms, and near misses of terms, that clean documents use are no sign of abuse here.
    misleading = {r.hit for r in uses if r.clean > MAX_CLEAN * r.n}
    terms = {term: weight for term, weight in terms.items() if f"0{term}" not in misleading}
    # Short terms have many real words one letter away, so a single clean use or a lack of labels rules that out.
    used = {r.hit for r in uses if r.clean}
    short = {term for term in terms if len(term) < SURE_LETTERS and (not clean or f"1{term}" in used)}
    exact = frozenset(short | {term for term in terms if f"1{term}" in misleading or f"2{term}" in misleading})
    swapped = frozenset(term for term in exact if f"2{term}" not in misleading)
    model = ToxicityModel(terms, exact, swapped, frozenset(stems), DEFAULT_COEFFICIENTS)
    if not (toxic and clean):
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in batches:
            amounts = _amounts(batch.column(0), lexicon)
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, amounts.T)], ["toxic", "abuse", "quoted"])

    measured = sample.select("text", "toxic").mapInArrow(measure, "toxic long, abuse double, quoted double").toPandas()
    return replace(model, coefficients=_fit(measured[["abuse", "quoted"]].to_numpy(), measured["toxic"].to_numpy(float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; null and empty texts score as texts without terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in batches:
            scores = model.score(_amounts(batch.column(1), lexicon))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def reject_toxic(documents: DataFrame, model: ToxicityModel, limit: float = REJECT_SCORE) -> DataFrame:
    """The rows of ``documents``, all columns, whose ``text`` scores below ``limit``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in batches:
            scores = model.score(_amounts(batch.column(batch.schema.get_field_index("text")), lexicon))
            yield batch.filter(pa.array(scores < limit))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with a model fitted on two thirds of the labels."""
    documents, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    scores = score_toxicity(documents, fit_toxicity(documents, labels))
    predicted = (F.col("score") >= REJECT_SCORE).cast("int")
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
