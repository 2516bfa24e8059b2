"""Helpers for writing file stream input and simulating streaming failures."""

from pathlib import Path

import pyarrow.parquet as pq

from barloom.schemas import EQUITY_BARS_SCHEMA
from tests.builders import make_arrow_table


class LandingZone:
    """A data directory whose tables receive Parquet files incrementally."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.files = 0

    def land(self, table_name, arrow_table):
        self.files += 1
        path = self.folder / f"{table_name}.parquet" / f"{self.files}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, path)
        return path

    def land_bars(self, *rows):
        records = [
            {"ingest_seq": 100 * self.files + i, **row} for i, row in enumerate(rows)
        ]
        return self.land("equity_1min", make_arrow_table(EQUITY_BARS_SCHEMA, records))


def delete_last_commit(job_dir: Path):
    """Delete the checkpoint's last commit to simulate a crash after the batch's writes, forcing it to be replayed."""
    (commits_dir,) = job_dir.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()
