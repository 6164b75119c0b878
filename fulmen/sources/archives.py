"""Read and unpack the remote service's zip archives, which contain data files (bodies), manifests and previews."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from fulmen.functions.times import from_micros
from fulmen.operators.ordering import last_per_key
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.store import create_empty_df
from fulmen.sources.workspace import exists

BODY_MARKER = "BODY"
# Deduplication order: when several archives contain the same member name, the last one in this order is kept.
LANDING_ORDER = ["landed_at", "archive_id"]

_CONTENTS_SCHEMA = "error string, n_members int, bodies array<struct<member_name:string,content:binary>>"
_CONTENTS_ARROW_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "n_members": pa.int32(),
        "bodies": pa.list_(
            pa.struct({"member_name": pa.string(), "content": pa.binary()})
        ),
    }
)
# Approximate uncompressed size of the batches returned to Spark, regardless of the compression ratio.
BATCH_BYTES = 32 * 2**20
_READ_BYTES = 2**20
# Caps the broadcast Bloom filter at about 16 MB.
_BLOOM_FILTER_SIZE = 2**22


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.zip` files in a directory, using the `zip_archives` table schema."""
    if not exists(spark, folder):
        return create_empty_df(spark, to_ddl(TABLE_SCHEMAS["zip_archives"]))
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.zip", recursiveFileLookup=True)
        .load(folder)
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("archive_id"),
        col("path").alias("zip_path"),
        col("content").alias("zip_bytes"),
        from_micros("unix_micros(modificationTime)").alias("landed_at"),
    )


def unpack(archives: DataFrame) -> DataFrame:
    """Replace `zip_bytes` with `n_members` and `bodies` (sorted by name), or with `error` for a corrupt archive.

    Archives are unpacked in the tasks that read them, so their bytes are not shuffled.
    """
    passthrough_ddl = archives.drop("zip_bytes").schema.toDDL()
    return archives.mapInArrow(
        _unpack_batches, f"{passthrough_ddl}, {_CONTENTS_SCHEMA}"
    )


def bodies(unpacked: DataFrame) -> DataFrame:
    """Explode the valid archives into one row per body."""
    return unpacked.select("archive_id", "landed_at", inline("bodies"))


def get_latest_copies(unpacked: DataFrame) -> DataFrame:
    """Return the latest archive for each body name. The input needs the `LANDING_ORDER` columns and `names`."""
    copies = unpacked.select(*LANDING_ORDER, explode("names").alias("member_name"))
    return last_per_key(copies, ["member_name"], LANDING_ORDER)


def select_bodies(unpacked: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the bodies listed in `copies`. Deduplicate on names first, since only this step shuffles contents."""
    return bodies(unpacked).join(copies, ["archive_id", "member_name"], "left_semi")


def get_latest_bodies(unpacked: DataFrame) -> DataFrame:
    """Deduplicate bodies by name, keeping the copy from the most recently landed archive."""
    return select_bodies(unpacked, get_latest_copies(drop_body_contents(unpacked)))


def drop_body_contents(unpacked: DataFrame) -> DataFrame:
    """Replace `bodies` with a `names` array containing only their member names."""
    return unpacked.withColumn("names", col("bodies.member_name")).drop("bodies")


def bloom_filter_archives(archives: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter archives to those in `target_ids` without shuffling their bytes. False positives are possible."""
    slot = pmod(xxhash64("archive_id"), lit(_BLOOM_FILTER_SIZE)).alias("_slot")
    occupied_slots = broadcast(
        target_ids.filter(isnotnull("archive_id")).select(slot).distinct()
    )
    return (
        archives.select("*", slot)
        .join(occupied_slots, "_slot", "left_semi")
        .drop("_slot")
    )


def bad_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(isnotnull("error")).select(
        "archive_id", "zip_path", "landed_at", "error"
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("zip_bytes")
        results, buffered_bytes = [], 0
        for n_processed, zip_bytes in enumerate(batch["zip_bytes"], start=1):
            results.append(open_archive(zip_bytes.as_py()))
            buffered_bytes += sum(
                len(content) for _, content in results[-1].get("bodies", ())
            )
            if buffered_bytes >= BATCH_BYTES or n_processed == len(batch):
                contents = pa.RecordBatch.from_pylist(results, _CONTENTS_ARROW_SCHEMA)
                columns = (
                    passthrough[n_processed - len(results) : n_processed].columns
                    + contents.columns
                )
                yield pa.record_batch(
                    columns, names=passthrough.column_names + contents.column_names
                )
                results, buffered_bytes = [], 0


def open_archive(zip_bytes: bytes | None) -> dict:
    """Extract the bodies from an archive, reading every member in full to verify its checksum."""
    if zip_bytes is None:
        return {"error": "no content"}
    bodies_by_name = {}
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            members = archive.infolist()
            for member in members:
                with archive.open(member) as stream:
                    if BODY_MARKER in member.filename and "/" not in member.filename:
                        bodies_by_name[member.filename] = stream.read()
                    while stream.read(_READ_BYTES):
                        pass
    except MemoryError:
        raise
    except Exception as error:
        # The exception type for a corrupt archive depends on which decompressor or header parser fails.
        return {"error": f"{type(error).__name__}: {error}"}
    return {"n_members": len(members), "bodies": sorted(bodies_by_name.items())}
