"""Helpers for measuring a job's executor disk usage."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from typing import Any


def measure_shuffle_megabytes(spark, job: Callable[[], Any]) -> tuple[Any, float]:
    """Run the job and return its result and the total size in MB of the new shuffle files observed by polling."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job)
        while not future.done():
            wait([future], timeout=0.1)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    return future.result(), sum(file_sizes.values()) / 1e6
