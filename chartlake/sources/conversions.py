"""Storage for Bronze conversion output: Silver rows and quarantined records."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chartlake import schemas
from chartlake.sources import filesystem
from chartlake.sources.dataset import BASE_LOAD_ID, LOAD_COLUMN, Dataset
from chartlake.sources.journal import Journal

_LAYER_COLUMN = "layer"


@dataclass(frozen=True)
class ConversionStore:
    """The ``layer=silver`` and ``layer=quarantine`` partitions, both structured like ``layout``.

    A single write populates both, so raw text is parsed once without caching and both layers are
    committed by the same job. The ``load`` column identifies the load that wrote each row.
    """

    layout: Dataset

    @property
    def silver(self) -> Dataset:
        """The dataset of accepted rows, including each row's source file and position."""
        return self._layer(
            "silver", schemas.drop_fields(schemas.CONVERSION, "raw_text", "reason")
        )

    @property
    def quarantine(self) -> Dataset:
        """The dataset of rejected records, including their raw text and rejection reason."""
        return self._layer("quarantine", schemas.QUARANTINE)

    @property
    def journal(self) -> Journal:
        """The journal that manages writes to both layers."""
        schema = schemas.add_fields(
            self.layout.schema,
            **dict.fromkeys((LOAD_COLUMN, _LAYER_COLUMN), StringType()),
        )
        return Journal.inside(
            replace(self.layout, schema=schema, outer=(_LAYER_COLUMN,))
        )

    def accepted(self) -> DataFrame:
        """Read a consistent view of ``silver``, even if a write was interrupted."""
        silver_df = self.journal.read().filter(F.col(_LAYER_COLUMN) == "silver")
        return silver_df.select(*self.silver.schema.names)

    def observations(self) -> DataFrame:
        """Return the accepted rows without lineage and partition columns."""
        return self.accepted().select(*schemas.CONVERTED.names)

    def replace(self, converted_df: DataFrame) -> None:
        """Overwrite both layers with the converted records."""
        self.journal.target.replace(
            _add_layer_column(converted_df).withColumn(LOAD_COLUMN, F.lit(BASE_LOAD_ID))
        )

    def add_load(self, converted_df: DataFrame, load_id: str) -> None:
        """Append the converted records. Retries with the same load ID are idempotent."""
        self.journal.add_load(_add_layer_column(converted_df), load_id)

    def replace_days(self, accepted_df: DataFrame, load_id: str) -> None:
        """Overwrite the Silver date partitions present in ``accepted_df``."""
        self.journal.rewrite(
            _add_layer_column(accepted_df).withColumn(LOAD_COLUMN, F.lit(load_id))
        )

    def _layer(self, name: str, schema: StructType) -> Dataset:
        extra_fields = dict.fromkeys((LOAD_COLUMN, *self.layout.folders), StringType())
        path = filesystem.join(self.layout.path, f"{_LAYER_COLUMN}={name}")
        return replace(
            self.layout, path=path, schema=schemas.add_fields(schema, **extra_fields)
        )


def _add_layer_column(converted_df: DataFrame) -> DataFrame:
    """Route each row to the Silver or quarantine layer.

    Invalid UTF-8 in quarantined text is replaced with U+FFFD; Bronze retains the original bytes.
    """
    is_rejected = F.isnotnull("reason")
    return converted_df.withColumns(
        {
            _LAYER_COLUMN: F.when(is_rejected, "quarantine").otherwise("silver"),
            "raw_text": F.when(is_rejected, F.make_valid_utf8("raw_text")),
        }
    )
