"""Small input tables written as Parquet into a fresh folder, for known-answer tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pandas as pd

CATALOG_COLUMNS = ["category", "indicator_id", "weight", "higher_is_better"]


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def write_tables(folder: str, **frames: pd.DataFrame) -> str:
    for name, frame in frames.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False,
                         coerce_timestamps="us", allow_truncated_timestamps=True)
    return folder


def obs(rows, fetched=datetime(2025, 3, 1, 12, 0, 0), pull_id=1) -> pd.DataFrame:
    """rows: (indicator_id, country_name, date text, value)."""
    df = pd.DataFrame(rows, columns=["indicator_id", "country_name", "date", "value"])
    df.insert(0, "pull_id", pull_id)
    df["value"] = df["value"].astype("float64")
    df["fetched_at"] = pd.Timestamp(fetched)
    return df[["pull_id", "indicator_id", "country_name", "date", "value", "fetched_at"]]


def catalog(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=CATALOG_COLUMNS).astype({"weight": "float64"})


def aliases(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["country_code", "country_name"])


def ignore(names) -> pd.DataFrame:
    return pd.DataFrame({"name": list(names)}, dtype="object")


def quotes(rows) -> pd.DataFrame:
    """rows: (quote_id, country, instrument, source, quote_date text, value, received_at)."""
    df = pd.DataFrame(rows, columns=["quote_id", "country", "instrument", "source",
                                     "quote_date", "value", "received_at"])
    df["quote_id"] = df["quote_id"].astype("int64")
    df["value"] = df["value"].astype("float64")
    df["received_at"] = pd.to_datetime(df["received_at"])
    return df
