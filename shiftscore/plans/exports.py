"""Archive jobs: unpack, detect dialects, map labels, merge into staging
and promote into facts."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.time import archive_date, event_time, iso_week_key
from shiftscore.operators import facts as fx
from shiftscore.operators.deliveries import delivery_receipts
from shiftscore.operators.exports import export_change_rows, export_rejects, key_alias_summary
from shiftscore.operators.merge import (STAGE_KEY, add_changes, change_rows, derived_columns,
                                        evolve_schema, latest_changes, merge_changes, merge_latest,
                                        upsert_facts)
from shiftscore.plans.params import DEFAULT_RUN, RunParameters
from shiftscore.plans.store import job_tables
from shiftscore.session import output_root
from shiftscore.sources import archives as ar
from shiftscore.sources.tables import read_table


def _archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_archives")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.member_records(ar.archive_members(_archives(spark, base_dir)))


def archive_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV members of every delivered archive."""
    return ar.archive_members(_archives(spark, base_dir))


def dataset_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dataset each archive feeds."""
    return _archives(spark, base_dir).select("archive", ar.route_dataset("archive").alias("dataset"))


def csv_dialect_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected delimiter and encoding of each member, with counts."""
    return ar.dialect_summary(_records(spark, base_dir))


def header_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header fields of each member, raw and cleaned."""
    return ar.header_fields(_records(spark, base_dir))


def key_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key column of each findings member and whether it was renamed."""
    return key_alias_summary(_records(spark, base_dir))


def staged_facts(staged: DataFrame, lookup: DataFrame | None, week_key: bool = True,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Derive the published fact columns (plus ``extra`` staged columns)
    from staged values."""
    out = staged.withColumn("event_ts", event_time())
    if week_key and "week_key" not in out.columns:
        out = out.withColumn("week_key", iso_week_key("event_ts"))
    if lookup is not None:
        out = fx.with_flag(out, lookup)
    return fx.fact_projection(out, extra)


def daily_export_load(spark: SparkSession, base_dir: str,
                      run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Every delivered archive merged into empty staging, as facts.

    Writes the decoded records, each member's dialect, the rejects, staging
    and the facts by dataset and week.
    """
    write = job_tables(spark, "export_load")
    records = write("member_records", lambda: _records(spark, base_dir))
    write("member_dialects", lambda: ar.dialect_summary(records))
    write("rejects", lambda: export_rejects(records))
    staged = write("staging", lambda: merge_changes(
        export_change_rows(records, batch=1), None, run.batch_id, run.as_of), ["dataset"])
    facts = write("facts", lambda: staged_facts(staged, fx.flag_lookup(spark, base_dir)),
                  ["dataset", "week_key"])
    return facts.select(*fx.FACT_COLUMNS)


def load_delivery_folder(spark: SparkSession, folder: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Load all ZIP files of a folder and return a receipt per CSV member.

    Damaged files are listed with their fault, and the others load. Staging
    and the receipts are written below the output folder, anew in each call.
    """
    target = os.path.join(output_root(spark), "deliveries", run.batch_id, uuid.uuid4().hex)

    def stored(name: str, rows: DataFrame, *by: str) -> DataFrame:
        path = os.path.join(target, name)
        rows.write.partitionBy(*by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    members = stored("members", ar.unpacked_members(ar.archive_folder(spark, folder)))
    records = stored("member_records", ar.member_records(members.where("fault is null")))
    changes = export_change_rows(records, batch=1)
    stored("staging", merge_changes(changes, None, run.batch_id, run.as_of), "dataset")
    return stored("receipts", delivery_receipts(members, records, changes))


def staging_upsert(spark: SparkSession, base_dir: str,
                   run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Oak members merged into an empty staging table, written as a snapshot."""
    write = job_tables(spark, "oak_staging")
    records = write("member_records", lambda: ar.member_records(ar.archive_members(
        _archives(spark, base_dir).where(ar.route_dataset("archive") == "oak"))))
    staged = write("staging", lambda: merge_changes(
        export_change_rows(records, batch=1), None, run.batch_id, run.as_of))
    return staged.select("record_key", "person_id", "role", "mode", "source_file")


def fact_upsert(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Two successive batches of findings: staging merge, then fact upsert
    that keeps the week key of facts that already have one.

    Staging and facts are written after each batch, and the next one starts
    from the stored tables.
    """
    write = job_tables(spark, "fact_upsert")
    rows = fx.keyed_rows(fx.landed_rows(spark, base_dir, "findings"), "findings")
    early = F.coalesce(F.date_format(archive_date("archive"), "yyyyMMdd") < run.second_batch_from, F.lit(False))

    def promoted(staged: DataFrame, stored: DataFrame | None) -> DataFrame:
        return upsert_facts(stored, merge_latest(staged, run.batch_id, run.as_of)).drop("source_file")

    first = write("staging_1", lambda: latest_changes(change_rows(rows.where(early), batch=1)))
    facts = write("facts_1", lambda: promoted(first, None))
    second = change_rows(rows.where(~early), batch=1)
    staging = write("staging_2", lambda: add_changes(first, second))
    touched = staging.join(second.select(*STAGE_KEY).distinct(), list(STAGE_KEY), "left_semi")
    return write("facts_2", lambda: promoted(touched, facts)).select(
        "record_key", event_time().alias("event_ts"), "week_key", "status")


def schema_evolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The derived columns each stored fact table holds after evolution.

    Fact tables are written with their source columns; those that the
    enrichment fills are then added as NULLs, without rewriting a value.
    """
    write = job_tables(spark, "schema_evolve")
    held = []
    for ds in fx.DATASETS:
        stored = write(ds, lambda: fx.load_facts(spark, base_dir, [ds], flag=False).drop(
            *derived_columns(ds), "flagged"))
        evolved = evolve_schema(stored, ds)
        listed = F.inline(F.array(*[F.struct(
            F.lit(ds).alias("dataset"), F.lit(c).alias("column_name"),
            F.lit(evolved.schema[c].dataType.simpleString()).alias("data_type"))
            for c in evolved.columns if c not in stored.columns]))
        held.append(evolved.agg(F.count(F.lit(1)).alias("n_rows")).select(listed))
    return reduce(DataFrame.unionByName, held)
