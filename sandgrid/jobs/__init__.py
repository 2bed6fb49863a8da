"""One function per job, taking a Spark session and a folder of landed tables, with reference SQL beside it."""
