"""Load and query a valid-time data warehouse with PySpark."""

from spanhouse.errors import (
    InvalidSpec,
    LayoutMismatch,
    LoadRefused,
    SpanhouseError,
    StoreError,
    TableNotFound,
    ValuesDoNotFit,
)
from spanhouse.plans.forms import run_forms, validate_forms
from spanhouse.plans.loader import LoadResult, load, load_days, load_table, plan_load
from spanhouse.plans.quarantine import load_with_quarantine
from spanhouse.session import build_session
from spanhouse.sources.csv import export_table
from spanhouse.sources.metastore import MetastoreStore
from spanhouse.sources.parquet import ParquetStore
from spanhouse.sources.store import Store
from spanhouse.spec import (
    ColumnSpec,
    FixedText,
    LoadSpec,
    NationalText,
    Number,
    Role,
    Text,
)

__all__ = [
    "ColumnSpec",
    "FixedText",
    "InvalidSpec",
    "LayoutMismatch",
    "LoadRefused",
    "LoadResult",
    "LoadSpec",
    "MetastoreStore",
    "NationalText",
    "Number",
    "ParquetStore",
    "Role",
    "SpanhouseError",
    "Store",
    "StoreError",
    "TableNotFound",
    "Text",
    "ValuesDoNotFit",
    "build_session",
    "export_table",
    "load",
    "load_days",
    "load_table",
    "load_with_quarantine",
    "plan_load",
    "run_forms",
    "validate_forms",
]
