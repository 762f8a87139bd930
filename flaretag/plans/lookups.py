"""Store cleaned messages in a bucketed table for efficient repeated lookups and joins by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flaretag.operators.cleaning import MESSAGE_COLUMNS, LabelledData
from flaretag.sources.bucketed import BucketedTable


def write_bucketed_by_id(data: LabelledData, location: str) -> None:
    """Write cleaned rows bucketed by id, along with their label names, overwriting ``location``."""
    BucketedTable.write(
        data.rows.select(*MESSAGE_COLUMNS, "label_values"),
        "id",
        location,
        {"labels": data.labels},
    )


def lookup_by_id(
    spark: SparkSession, location: str, id_or_df: int | DataFrame | None
) -> LabelledData:
    """Fetch the stored rows for one id, or left join a DataFrame to the stored rows on ``id``.

    A single-id lookup reads only that id's buckets. A DataFrame of any size is joined without shuffling the stored rows.
    """
    table = BucketedTable(spark, location)
    result_df = (
        table.join(id_or_df)
        if isinstance(id_or_df, DataFrame)
        else table.fetch(id_or_df)
    )
    return LabelledData(result_df, tuple(table.properties["labels"]))
