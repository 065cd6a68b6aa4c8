"""Ingest and cleaning jobs that write tables: refresh, standard cleaning, integration, snapshot merge.

Every job that replaces a table publishes a new version (see
:mod:`sitelens.sources.sinks`): readers switch to it only once the write has
fully committed, and a stopped or failed run leaves the previous version in
place.  Re-running a job re-derives the same table from the same input.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import file_base_name, region_slug, region_token
from sitelens.operators import profiling, scoring
from sitelens.operators.cleaning import clean_stores, dedup_first_by, has_required, integration_base, integration_finish
from sitelens.operators.cleaning import out_of_range_coordinates
from sitelens.operators.snapshots import flag_latest, merge_latest, snapshot_rows
from sitelens.sources import hadoop_fs, sinks
from sitelens.sources.registry import drop_columns_matching, english_name
from sitelens.sources.zip_csv import archive_paths, member_headers, zip_csv_scan

log = logging.getLogger("sitelens")

# Refresh schedule (cron syntax): 00:00 on 1 February, May, August and November.
REFRESH_SCHEDULE = "0 0 1 2,5,8,11 *"


def publish_clean_stores(raw: DataFrame, table: str) -> str:
    """Standard cleaning of the raw registry, published as a new Parquet version of ``table``.

    Input and output row counts are observed during the single write job and logged.
    """
    seen = Observation("clean_stores_in")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    path = sinks.publish_parquet(clean_stores(observed), table, name="clean_stores")
    log.info("clean_stores: %s input rows", seen.get.get("rows"))
    return path


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def integrate_and_clean(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, object]:
    """Integration cleaning with store-id deduplication, exported as CSV, with audit reports.

    Writes ``<out_dir>/stores`` (UTF-8 CSV, header, no index) and the reports under
    ``<out_dir>/reports``: shape and types before and after, missing values per column, rows
    removed as duplicate store ids, and rows with an out-of-range coordinate.  Returns the figures.

    What remains after deduplication is observed during the CSV write.  All figures of the rows before it come from one
    aggregate of its own: an observation ahead of a shuffle counts rows again when a lost executor's tasks are repeated.
    """
    seen_dedup, seen_out = (Observation(f"integration_{n}") for n in ("dedup", "out"))
    parsed = profiling.coordinates(raw)
    missing = [F.count_if(profiling.missing_value(raw, c)).alias(c) for c in raw.columns]
    outliers = F.count_if(out_of_range_coordinates("lon", "lat")).alias("_out_of_range")
    complete = F.count_if(has_required()).alias("_with_required")
    raw_figures = parsed.agg(_count("_rows"), outliers, complete, *missing).first()
    deduplicated = dedup_first_by(integration_base(raw), "store_id", "ingest_seq").observe(seen_dedup, _count("rows"))
    clean = integration_finish(deduplicated).observe(seen_out, _count("rows"))
    sinks.write_csv(clean, f"{out_dir}/stores")

    rows_in, rows_base, rows_out = raw_figures["_rows"], raw_figures["_with_required"], seen_out.get["rows"]
    removed = rows_base - seen_dedup.get["rows"]
    shape = [
        (stage, i + 1, f.name, f.dataType.simpleString(), rows)
        for stage, schema, rows in (("before", raw.schema, rows_in), ("after", clean.schema, rows_out))
        for i, f in enumerate(schema.fields)
    ]
    reports = {
        "shape": spark.createDataFrame(shape, "stage string, position int, column_name string, column_type string, rows long"),
        "missing": spark.createDataFrame(
            [(c, raw_figures[c], rows_in, 100.0 * raw_figures[c] / rows_in if rows_in else None) for c in raw.columns],
            "column_name string, missing long, rows long, missing_pct double",
        ),
        "duplicates": spark.createDataFrame(
            [(rows_base, seen_dedup.get["rows"], removed)], "rows long, kept long, removed long"
        ),
        "out_of_range": spark.createDataFrame([(raw_figures["_out_of_range"],)], "out_of_range long"),
    }
    for name, df in reports.items():
        df.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/reports/{name}")
    figures = {"rows_in": rows_in, "rows_out": rows_out, "duplicates_removed": removed,
               "out_of_range": raw_figures["_out_of_range"]}
    log.info("integrate_and_clean: %s", json.dumps(figures))
    return figures


def archive_members(spark: SparkSession, archives: str | list[str]) -> list[tuple[str, tuple[str, ...]]]:
    """(member name, header) of every top-level CSV member; one small row per delivered file."""
    return [(r["member_name"], tuple(r["header"])) for r in member_headers(spark, archives).collect()]


def _region_token_of(name: str) -> str | None:
    parts = name.rsplit("/", 1)[-1].split("_")
    return parts[2] if len(parts) >= 3 else None


def _column_name(header: str) -> str:
    return english_name(header.strip())


def snapshot_from_archives(
    spark: SparkSession, archives: str | list[str], keep_malformed: bool = False
) -> tuple[DataFrame, list[str]]:
    """Registry rows of the delivered archives with their region slug, and the names of malformed files.

    A member whose name has fewer than three ``_``-separated parts has no region and is listed
    as malformed.  Its rows are left out, or with ``keep_malformed`` kept with a NULL region.  Files sharing a region are unioned.  ``source_file`` is
    the member's base name; ``ingest_seq`` is read as a number when the files carry it.  Index columns that a
    spreadsheet or data frame left in a file (``Unnamed: 0``) are dropped.
    """
    members = archive_members(spark, archives)
    rejected = sorted(name for name, _ in members if _region_token_of(name) is None)
    columns: dict[str, None] = {}
    for _, header in sorted(members, key=lambda m: m[1]):
        for c in header:
            columns.setdefault(_column_name(c), None)
    rows = drop_columns_matching(zip_csv_scan(spark, archives, list(columns), rename=_column_name))
    base = file_base_name("member_name")
    token = region_token(base)
    known = rows if keep_malformed else rows.filter(token.isNotNull())
    table = known.withColumn("source_file", base).withColumn("region", region_slug(token))
    if "ingest_seq" in table.columns:
        table = table.withColumn("ingest_seq", F.col("ingest_seq").try_cast("long"))
    else:
        table = table.withColumn("ingest_seq", F.monotonically_increasing_id())
    return table.drop("member_name"), rejected


def refresh_snapshot(spark: SparkSession, archives: str | list[str], table: str) -> tuple[str, list[str]]:
    """Replaces the raw store table from delivered archives, partitioned by region slug.

    Returns the published version path and the rejected file names.  The previous version
    stays readable until the new one has committed; a rerun publishes an identical version.
    """
    snapshot, rejected = snapshot_from_archives(spark, archives)
    if rejected:
        log.warning("refresh_snapshot: rejected files with malformed names: %s", ", ".join(rejected))
    path = sinks.publish_parquet(snapshot, table, partition_by=["region"], name="raw_stores")
    return path, rejected


def _stage_done(spark: SparkSession, stage_dir: str) -> str | None:
    for name in sorted(hadoop_fs.list_names(spark, stage_dir)):
        if hadoop_fs.exists(spark, f"{stage_dir}/{name}/_SUCCESS"):
            return f"{stage_dir}/{name}"
    return None


def _run_stage(spark: SparkSession, stage_dir: str, write) -> str:
    """Runs a stage unless a completed attempt exists; each attempt writes a fresh folder."""
    done = _stage_done(spark, stage_dir)
    if done:
        log.info("stage already complete: %s", done)
        return done
    path = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
    hadoop_fs.ensure_commit_marker(spark)
    write(path)
    return path


def quarterly_refresh_and_rank(
    spark: SparkSession,
    archives: str | list[str],
    base: str,
    run_id: str,
    province: str,
    target: str,
) -> dict[str, str]:
    """Refresh raw stores, clean them and rank one province, publishing only when every stage succeeds.

    Stages write under ``<base>/runs/<run_id>/<stage>``; a rerun with the same ``run_id``
    resumes after the last completed stage.  Run ids should sort in time order (for
    example ``2024Q3``), since readers take the greatest published one.  Publishing writes a manifest under
    ``<base>/published``, and readers (:func:`published_run`) only ever see complete runs.

    A run id belongs to one province, target and set of archives; using it with others raises
    an error.  Rows of files with malformed names are ranked too, and the names are logged.
    """
    run_dir = f"{base}/runs/{run_id}"
    files = sorted(row["path"] for row in archive_paths(spark, archives).collect())
    parameters = {"province": province, "target": target, "archives": files}
    saved = f"{run_dir}/parameters.json"
    if not hadoop_fs.exists(spark, saved):
        hadoop_fs.write_text(spark, saved, json.dumps(parameters, ensure_ascii=False))
    elif json.loads(hadoop_fs.read_text(spark, saved)) != parameters:
        raise ValueError(f"run {run_id} was started with other parameters: see {saved}")

    def write_raw(path: str) -> None:
        snapshot, malformed = snapshot_from_archives(spark, archives, keep_malformed=True)
        if malformed:
            log.warning("quarterly run %s: files without a region in their name: %s", run_id, ", ".join(malformed))
        snapshot.write.partitionBy("region").parquet(path)

    raw_path = _run_stage(spark, f"{run_dir}/raw", write_raw)
    clean_path = _run_stage(
        spark, f"{run_dir}/clean", lambda p: clean_stores(spark.read.parquet(raw_path)).write.parquet(p)
    )
    rank_path = _run_stage(
        spark,
        f"{run_dir}/ranking",
        lambda p: scoring.rank_in_province(spark.read.parquet(clean_path), province, target)
        .coalesce(1)
        .write.parquet(p),
    )
    manifest = {"run_id": run_id, "raw": raw_path, "clean": clean_path, "ranking": rank_path}
    marker = f"{base}/published/{run_id}.json"
    if not hadoop_fs.exists(spark, marker):
        hadoop_fs.write_text(spark, marker, json.dumps(manifest, ensure_ascii=False))
    return manifest


def published_run(spark: SparkSession, base: str) -> dict[str, str] | None:
    """The manifest of the published quarterly run with the greatest run id, or None."""
    names = sorted(n for n in hadoop_fs.list_names(spark, f"{base}/published") if n.endswith(".json"))
    if not names:
        return None
    return json.loads(hadoop_fs.read_text(spark, f"{base}/published/{names[-1]}"))


def upsert_latest_stores(spark: SparkSession, raw: DataFrame, table: str) -> str:
    """Merges a registry snapshot into the current-store table keyed by store id (newest month wins).

    The merge is order-independent and idempotent, so re-running it after a stop, or merging an
    older snapshot, leaves the same table.
    """
    incoming = snapshot_rows(raw)
    current = sinks.latest_version(spark, table)
    merged = merge_latest(incoming, spark.read.parquet(current)) if current else merge_latest(incoming)
    return sinks.publish_parquet(merged, table, name="latest_stores")


def read_latest_stores(spark: SparkSession, table: str) -> DataFrame:
    """The current-store table with ``in_latest`` (whether a store is in the newest delivery)."""
    return flag_latest(sinks.read_published(spark, table)).drop("ingest_seq")
