"""State files that track the active parts of an incrementally written table, and the compaction policy for small parts.

Parts are immutable. A step writes new parts and then publishes a state that references them, so an interrupted step
leaves the table unchanged.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from fulmen.sources.workspace import Folder, read_text, generate_run_id, write_text


def read_state(spark: SparkSession, path: str) -> dict:
    """Return the latest state published in a folder, or an empty dict if there is none."""
    state_files = Folder(spark, path).names("states")
    return (
        json.loads(read_text(spark, f"{path}/states/{max(state_files)}"))
        if state_files
        else {}
    )


def publish_state(spark: SparkSession, path: str, state: dict) -> None:
    """Atomically publish a new state file that supersedes the folder's current state."""
    folder = Folder(spark, path)
    run_id = generate_run_id()
    write_text(spark, f"{path}/drafts/{run_id}", json.dumps(state))
    folder.make("states")
    folder.rename(f"drafts/{run_id}", f"states/{run_id}")


def select_parts_to_compact(sizes: Mapping[str, int], new_size: int) -> list[str]:
    """Select the parts to compact into a new part, so that every remaining part is at least twice its size.

    This keeps both the number of parts and the write amplification logarithmic in the table size.
    """
    selected = []
    for name in sorted(sizes, key=sizes.get):
        if sizes[name] >= max(2 * new_size, 1):
            break
        selected.append(name)
        new_size += sizes[name]
    return selected
