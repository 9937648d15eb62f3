"""Materialized tables updated incrementally from the raw table or the feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from studylake.ingest.deliveries import filter_valid_deliveries, with_validation_result
from studylake.operators.ranking import last_per_key
from studylake.plans.current_table import STATE_FIELDS
from studylake.sources.scratch import materialize
from studylake.sources.tables import CommitTable, KeyedTable
from studylake.staging import relations
from studylake.staging.fields import materialize_fields
from studylake.streaming.runner import process_available, deduplicate_batch

_ROW_COUNTS = {
    relations.STUDIES.name: "study_rows",
    relations.CONDITIONS.name: "condition_rows",
    relations.INTERVENTIONS.name: "intervention_rows",
    relations.LOCATIONS.name: "location_rows",
}


def maintain_current_studies(feed_df: DataFrame, stream_dir: str) -> DataFrame:
    """Update and return a table of the latest delivery for each study.

    Deliveries are ordered by `sent_at`, falling back to `received_at`, so a late delivery never
    overwrites a newer one. The streaming state holds one row per study.
    """
    states_df = filter_valid_deliveries(
        with_validation_result(feed_df, *STATE_FIELDS)
    ).select(
        "nct_id",
        "delivery_id",
        coalesce("sent_at", "received_at").alias("event_at"),
        "source",
        *STATE_FIELDS,
    )
    latest_df = last_per_key(states_df, ["nct_id"], ["event_at", "delivery_id"])
    table = KeyedTable(
        feed_df.sparkSession, f"{stream_dir}/studies", latest_df.schema, ["nct_id"]
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.log.commits():
            # A replayed batch must still be fully consumed, or Spark will not commit its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id)

    process_available(latest_df, stream_dir, upsert_batch, output_mode="update")
    return table.read()


def maintain_staging_tables(raw_df: DataFrame, stream_dir: str) -> dict[str, DataFrame]:
    """Update the four staging tables, including each row's version `id`, and return them by name.

    If the job stops between writes, the replayed batch writes only to tables missing that commit.
    """
    tables = {
        relation.name: CommitTable(
            raw_df.sparkSession,
            f"{stream_dir}/{relation.name}",
            relation.rows(raw_df, keep=["id"]).schema,
        )
        for relation in relations.RELATIONS
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize_fields(
            batch_df, relations.STAGED_FIELDS, keep=["id", *relations.STUDIES.lineage]
        )
        for relation in relations.RELATIONS:
            table = tables[relation.name]
            if batch_id not in table.commits():
                table.append(relation.rows(parsed_df, keep=["id"]), batch_id)

    process_available(raw_df, stream_dir, append_batch)
    return {name: table.read() for name, table in tables.items()}


def count_rows_per_version(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows per version in each staging table."""
    tagged_dfs = (
        df.select("id", "nct_id", lit(name).alias("table"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("id", "nct_id")
        .agg(
            *(
                count_if(col("table") == name).alias(column)
                for name, column in _ROW_COUNTS.items()
            )
        )
    )


def maintain_country_counts(raw_df: DataFrame, stream_dir: str) -> DataFrame:
    """Update and return exact study and site counts per country.

    A log of seen (study, country) pairs ensures that a study is counted only once per country.
    """
    spark = raw_df.sparkSession
    pair_keys = ["nct_id", "country"]
    pair_log = CommitTable(
        spark,
        f"{stream_dir}/country_studies",
        "country string, nct_id string",
        look_up_by="nct_id",
    )
    counts_table = CommitTable(
        spark,
        f"{stream_dir}/counts",
        "country string, trial_count bigint, location_count bigint, last_ingested_at timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        site_counts_df = materialize(
            relations.LOCATIONS.rows(batch_df, *pair_keys, keep=["ingested_at"])
            .filter(col("country").isNotNull())
            .groupBy(*pair_keys)
            .agg(
                count("*").alias("location_count"),
                F.max("ingested_at").alias("last_ingested_at"),
            ),
            "sites",
        )
        new_pairs_df = deduplicate_batch(
            pair_log, site_counts_df.dropna(subset=["nct_id"]), pair_keys, batch_id
        )
        increments_df = site_counts_df.withColumn("trial_count", lit(0)).unionByName(
            new_pairs_df.withColumn("trial_count", lit(1)), allowMissingColumns=True
        )
        counts_table.revise(
            batch_id,
            lambda snapshot_df: snapshot_df.unionByName(increments_df.drop("nct_id"))
            .groupBy("country")
            .agg(
                F.sum("trial_count").alias("trial_count"),
                F.sum("location_count").alias("location_count"),
                F.max("last_ingested_at").alias("last_ingested_at"),
            ),
        )

    process_available(raw_df, stream_dir, process_batch)
    return counts_table.read_last()
