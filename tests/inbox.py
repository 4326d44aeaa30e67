from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


class Inbox:
    """A data directory that simulates incremental loads into a table, one Parquet file per load."""

    def __init__(self, directory: Path, name: str, source_dir: str) -> None:
        self.data_dir = str(directory)
        self._table = directory / f"{name}.parquet"
        self._table.mkdir(parents=True)
        self.source = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pq.read_table(f"{source_dir}/services.parquet"),
            directory / "services.parquet",
        )

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self._table / f"load-{len(list(self._table.iterdir()))}.parquet"
        )
