"""The product registry, which maps each product to its remote collection and file name pattern."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, col, create_map, lit, try_element_at, when

from fulmen.sources.tables import read_table, table_path
from fulmen.sources.workspace import exists

# Product codes and their default file name patterns, which the registry can override.
FLASHES = "l2lfl"
GROUPS = "l2lgr"
EVENTS = "l2lef"
FILTERED_DETECTOR_EVENTS = "l1ble"
ALL_DETECTOR_EVENTS = "l0le"
NAME_PATTERNS = {
    FLASHES: "LI-2-LFL-",
    GROUPS: "LI-2-LGR-",
    EVENTS: "LI-2-LEF-",
    FILTERED_DETECTOR_EVENTS: "LI-1B-LE-",
    ALL_DETECTOR_EVENTS: "LI-0-LE-",
}
# Table names for the products that have one row per observation.
OBSERVATION_TABLES = {FLASHES: "raw_flashes", GROUPS: "raw_groups"}
RAW_TABLES = OBSERVATION_TABLES | {EVENTS: "raw_event_chunks"}

# The registry is a small config table that is inlined into expressions; more rows indicate the wrong input table.
MAX_PRODUCTS = 1_000


@dataclass(frozen=True)
class Registry:
    collections: dict[str, str]
    name_patterns: dict[str, str]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Registry":
        rows = sorted(
            read_table(spark, data_dir, "product_registry").take(MAX_PRODUCTS + 1)
        )
        if len(rows) > MAX_PRODUCTS:
            raise ValueError(
                f"The product registry holds more than {MAX_PRODUCTS} products"
            )
        return cls(
            collections={row.product: row.collection_code for row in rows},
            name_patterns={row.product: row.name_pattern for row in rows},
        )

    def require(self, product: str) -> None:
        if product not in self.collections:
            raise ValueError(
                f"Product {product!r} is not one of {sorted(self.collections)}"
            )

    def knows(self, product_col: str) -> Column:
        return self.collection_of(product_col).isNotNull()

    def collection_of(self, product_col: str) -> Column:
        return _map_column_values(product_col, self.collections)

    def name_pattern_of(self, product_col: str) -> Column:
        return _map_column_values(product_col, self.name_patterns)

    def product_of(self, collection_col: str) -> Column:
        """Look up the product for a collection code, or null if unknown. Ties resolve to the first product by name."""
        return _map_column_values(
            collection_col,
            {code: name for name, code in reversed(self.collections.items())},
        )

    def products_named_in(self, file_name_col: str) -> Column:
        """Return an array of the products whose pattern occurs in the file name, with null for each non-match."""
        matches = [
            when(col(file_name_col).contains(pattern), name)
            for name, pattern in self.name_patterns.items()
        ]
        return array(*matches).cast("array<string>")


def name_pattern(spark: SparkSession, data_dir: str, product: str) -> str:
    """Return the pattern used to name a product's saved data sets: the registered one, or else the default."""
    has_registry = exists(spark, table_path(data_dir, "product_registry"))
    registered_patterns = (
        Registry.load(spark, data_dir).name_patterns if has_registry else {}
    )
    return (NAME_PATTERNS | registered_patterns)[product]


def _map_column_values(key_col: str, mapping: dict[str, str]) -> Column:
    literals = [lit(text) for entry in mapping.items() for text in entry]
    return try_element_at(
        create_map(*literals).cast("map<string,string>"), col(key_col)
    )
