"""The three Gold tables: totals per region, per channel and region, and per category and region.

Silver rows are first mapped to partial aggregates, which can be merged in any grouping and order.
Full builds, shared pre-aggregates, incremental loads and streams all merge the same partial
aggregates, which keeps measure definitions consistent across them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from chartlake import schemas
from chartlake.operators.joins import join_on, union_all
from chartlake.operators.silver import with_null_for_empty_region

GRAIN_COLUMNS = ("region", "channel_title", "category_id", "video_id")

# The function that merges each partial aggregate, and the source column of each distinct count.
MEASURE_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "observations": F.sum,
    "rows_with_views": F.sum,
    "views": F.sum,
    "top_views": F.max,
    "likes": F.sum,
    "comments": F.sum,
}
DISTINCT_MEASURES = {
    "videos": "video_id",
    "channels": "channel_title",
    "categories": "category_id",
}
MEAN_MEASURE = "mean_views"


def tally(silver: DataFrame) -> DataFrame:
    """Map each row to a partial aggregate. Comments are null for dated Silver, which lacks them."""
    comments = (
        F.col("comment_count") if "comment_count" in silver.columns else F.lit(None)
    )
    return with_null_for_empty_region(silver).select(
        *GRAIN_COLUMNS,
        F.lit(1).cast("long").alias("observations"),
        F.col("view_count").isNotNull().cast("long").alias("rows_with_views"),
        F.col("view_count").alias("views"),
        F.col("view_count").alias("top_views"),
        F.col("like_count").alias("likes"),
        comments.cast("long").alias("comments"),
    )


def pre_aggregate(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates to the finest grain Gold needs: video, channel, category, region."""
    return partials.groupBy(*GRAIN_COLUMNS).agg(
        *(agg_func(name).alias(name) for name, agg_func in MEASURE_AGGREGATES.items())
    )


@dataclass(frozen=True)
class GoldTable:
    """A Gold table definition: its grouping keys and a mapping of output columns to measures."""

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        """The table schema, with the partition column ``region`` last."""
        key_types = {name: schemas.UNIFIED[name].dataType for name in self.keys}
        region_type = key_types.pop("region")
        measure_types = {
            column: DoubleType() if measure == MEAN_MEASURE else LongType()
            for column, measure in self.measures.items()
        }
        return schemas.struct(**key_types, **measure_types, region=region_type)

    @property
    def distinct(self) -> dict[str, str]:
        """The table's distinct-count measures, mapped to the Silver columns they count."""
        return {
            name: column
            for name, column in DISTINCT_MEASURES.items()
            if name in self.measures.values()
        }

    @property
    def totals(self) -> dict[str, Column]:
        """The expressions that merge the table's partial aggregates, keyed by measure."""
        required = {"rows_with_views", *self.measures.values()}
        return {
            name: agg_func(name)
            for name, agg_func in MEASURE_AGGREGATES.items()
            if name in required
        }

    def column_of(self, measure: str) -> str:
        """Return this table's column name for a measure."""
        return next(column for column, name in self.measures.items() if name == measure)

    def build(self, silver: DataFrame) -> DataFrame:
        """Build the table from Silver observations."""
        return self.roll_up(tally(silver))

    def roll_up(self, partials: DataFrame) -> DataFrame:
        """Roll up partial aggregates to the table's grain.

        Distinct counts shuffle on the counted column as well as the grouping keys, which spreads
        a skewed region or channel across all tasks.
        """
        distinct_counts = {
            name: F.count_distinct(column) for name, column in self.distinct.items()
        }
        return self.from_measures(
            self._grouped(partials, self.totals | distinct_counts)
        )

    def from_measures(self, df: DataFrame) -> DataFrame:
        """Compute mean views and map the measure columns to the table schema."""
        with_mean = df.withColumn(
            MEAN_MEASURE, F.try_divide("views", "rows_with_views")
        )
        return with_mean.select(
            *(
                F.col(self.measures.get(name, name)).alias(name)
                for name in self.schema.names
            )
        )

    def to_measures(self, df: DataFrame) -> DataFrame:
        """Rename the table's columns back to measure names and drop the mean."""
        return df.select(
            *self.keys,
            *(F.col(column).alias(name) for column, name in self.measures.items()),
        ).drop(MEAN_MEASURE)

    def _grouped(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )


TRENDING = GoldTable(
    "trending_analytics",
    keys=("region",),
    measures={
        "total_rows": "observations",
        "unique_videos": "videos",
        "total_views": "views",
        "total_likes": "likes",
        "total_comments": "comments",
        "avg_views_per_row": MEAN_MEASURE,
        "max_views": "top_views",
        "unique_channels": "channels",
        "unique_categories": "categories",
    },
)
CHANNEL = GoldTable(
    "channel_analytics",
    keys=("channel_title", "region"),
    measures={
        "total_videos": "videos",
        "total_rows": "observations",
        "total_views": "views",
        "total_likes": "likes",
        "total_comments": "comments",
        "avg_views_per_row": MEAN_MEASURE,
        "peak_views": "top_views",
        "categories": "categories",
    },
)
CATEGORY = GoldTable(
    "category_analytics",
    keys=("category_id", "region"),
    measures={
        "video_count": "observations",
        "unique_videos": "videos",
        "total_views": "views",
        "total_likes": "likes",
        "total_comments": "comments",
        "avg_views_per_row": MEAN_MEASURE,
        "unique_channels": "channels",
    },
)
TABLES = (TRENDING, CHANNEL, CATEGORY)


def table_totals(table: GoldTable, gold: DataFrame) -> DataFrame:
    """Return a one-row summary of a Gold table's rows, regions, observations and views.

    All totals except the row count match across tables from the same build.
    """
    return gold.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("region").alias("regions"),
        F.coalesce(F.sum(table.column_of("observations")), F.lit(0)).alias(
            "observations"
        ),
        F.sum("total_views").alias("total_views"),
    )


def region_totals(gold_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-region totals for each Gold table. ``gold_dfs`` is keyed by table name."""
    measures = union_all(
        table.to_measures(gold_dfs[table.name]).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in TABLES
    )
    return measures.groupBy("table_name", "region").agg(
        F.count("*").alias("gold_rows"),
        F.sum("observations").alias("observations"),
        F.sum("videos").alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comments").alias("total_comments"),
    )


def find_mismatched_groups(
    table: GoldTable, gold: DataFrame, silver: DataFrame
) -> DataFrame:
    """Reconcile a stored Gold table against current Silver and return the groups that differ.

    A ``finding`` is ``missing`` if Gold lacks the group, ``orphaned`` if Silver no longer has it,
    and ``stale`` if their row, video or view counts differ.
    """
    compared_measures = {"rows": "observations", "videos": "videos", "views": "views"}

    def select_measures(df: DataFrame, layer: str) -> DataFrame:
        measures = F.struct(
            *(
                F.col(measure).alias(label)
                for label, measure in compared_measures.items()
            )
        )
        return table.to_measures(df).select(*table.keys, measures.alias(layer))

    joined = join_on(
        select_measures(table.build(silver), "silver"),
        select_measures(gold, "gold"),
        table.keys,
        "full",
    )
    finding = (
        F.when(F.col("gold").isNull(), "missing")
        .when(F.col("silver").isNull(), "orphaned")
        .otherwise("stale")
    )
    return joined.filter(~F.col("gold").eqNullSafe(F.col("silver"))).select(
        *table.keys,
        finding.alias("finding"),
        *(
            F.col(layer)[label].alias(f"{layer}_{label}")
            for label in compared_measures
            for layer in ("gold", "silver")
        ),
    )
