"""Follow-up figures of every county, kept current while result sheets arrive.

Both kinds of result sheets are read as one stream.  Each line is reduced to the
follow-up measures it counts for.  Every batch keeps the last line of each kind of
the voters in it, and holds them against what was known of these voters before.
When a line changes what a voter counts for, only that difference goes on to the
county's figures: what an earlier line had counted is taken back, and an older line
that arrives late changes nothing.  Every so many batches the kept lines are merged
into one copy, as for the results tables.

Every batch writes its lines and the figures anew under its number, from those of the
batches before.  A batch that is repeated after a crash starts from the same lines and
writes the same rows again, and readers ignore repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.operators import canvass as C
from doorknock.session import cut_lineage
from doorknock.streaming.results import LINE_ORDER, MERGE_EVERY, folder_numbers, line_files, line_folders

MEASURES = [name for name, _ in C.FOLLOW_UP_MEASURES]
FIGURES = "county string, " + ", ".join(f"{m} bigint" for m in MEASURES)
SHEETS = {"street": C.clean_street_lines, "walk": C.clean_walk_lines}

# Place of a line in time, and the measures it counts for, one bit each.
LINE = "struct<at: bigint, upload_id: bigint, line_no: bigint, counts: bigint>"
LINES = "voter_id string, " + ", ".join(f"{sheet} {LINE}" for sheet in SHEETS)


def counted_lines(raw: DataFrame, kind: str) -> DataFrame:
    """voter_id and, in the column named after its kind of sheet, the LINE fields of every result line."""
    lines = SHEETS[kind](raw)
    absent = {f: F.lit("") for f in C.RESULT_FIELDS if f not in lines.columns}
    flagged = C.with_follow_up_flags(lines.withColumns(absent))
    counts = sum((F.col(flag).cast("bigint") * 2**bit for bit, (_, flag) in enumerate(C.FOLLOW_UP_MEASURES)), F.lit(0))
    at, upload, number = LINE_ORDER
    line = F.struct(F.unix_micros(at), F.col(upload).cast("bigint"), F.col(number).cast("bigint"), counts.cast("bigint")).cast(LINE)
    return flagged.select("voter_id", *((line if sheet == kind else F.lit(None).cast(LINE)).alias(sheet) for sheet in SHEETS))


def _last_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("voter_id").agg(*(F.max(sheet).alias(sheet) for sheet in SHEETS))


def _changes(arrived: DataFrame, known: DataFrame | None) -> DataFrame:
    """(voter_id, before, after): what voters counted for before lines arrived and count for now, where that differs."""
    lines = arrived.withColumn("new", F.lit(True))
    if known is not None:
        lines = lines.union(known.join(arrived, "voter_id", "left_semi").withColumn("new", F.lit(False)))

    def counted(wanted: Column) -> Column:
        last = [F.max(F.when(wanted, F.col(sheet)))["counts"] for sheet in SHEETS]
        return F.coalesce(last[0], F.lit(0)).bitwiseOR(F.coalesce(last[1], F.lit(0)))

    return (lines.groupBy("voter_id").agg(counted(~F.col("new")).alias("before"), counted(F.lit(True)).alias("after"))
            .where("before != after"))


def _summed(figures: DataFrame) -> DataFrame:
    return figures.groupBy("county").agg(*[F.sum(c).alias(c) for c in figures.columns if c != "county"])


def _figures(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The figures after the last batch, or after the last one with a number under ``before``."""
    done = [n for n in folder_numbers(spark, f"{table_dir}/figures/batch=*") if before is None or n < before]
    if not done:
        return spark.createDataFrame([], FIGURES)
    return spark.read.schema(FIGURES).parquet(f"{table_dir}/figures/batch={done[-1]}").distinct()


def start_dashboard(voters: DataFrame, street_path: str, walk_path: str, table_dir: str,
                    trigger: dict | None = None, max_files: int | None = None, merge_every: int = MERGE_EVERY):
    """Start the query that keeps the figures in ``table_dir`` current.

    ``voters`` (voter_id, county; repeats count) must stay the same over restarts.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is
    there and stop)."""
    spark = voters.sparkSession
    records = cut_lineage(voters.select("voter_id", "county"))
    lines = counted_lines(line_files(spark, street_path, max_files), "street").union(
        counted_lines(line_files(spark, walk_path, max_files), "walk"))

    def kept(*folders: str) -> DataFrame:
        return spark.read.schema(LINES).parquet(*folders)

    def update(batch: DataFrame, batch_id: int) -> None:
        def counts(column: str, bit: int):
            return F.shiftright(column, bit).bitwiseAND(F.lit(1))

        folder = f"{table_dir}/changes/batch={batch_id}"
        _last_lines(batch).write.mode("append").parquet(folder)
        earlier = line_folders(spark, table_dir, until=batch_id - 1)
        gained = _changes(kept(folder), kept(*earlier) if earlier else None).join(records, "voter_id").select(
            "county", *[(counts("after", bit) - counts("before", bit)).cast("bigint").alias(m) for bit, m in enumerate(MEASURES)])
        _summed(_figures(spark, table_dir, before=batch_id).union(gained)).write.mode("append").parquet(
            f"{table_dir}/figures/batch={batch_id}")
        if batch_id % merge_every == merge_every - 1:
            _last_lines(kept(*earlier, folder)).write.mode("append").parquet(f"{table_dir}/merged/upto={batch_id}")

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", f"{table_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dashboard(voters: DataFrame, table_dir: str) -> DataFrame:
    """Voters and follow-up figures per county, also of counties where nobody was canvassed."""
    everyone = voters.groupBy("county").agg(F.count("*").alias("voters")).select(
        "county", "voters", *[F.lit(0).cast("bigint").alias(m) for m in MEASURES])
    figures = _figures(voters.sparkSession, table_dir).select("county", F.lit(0).cast("bigint").alias("voters"), *MEASURES)
    return _summed(everyone.union(figures))
