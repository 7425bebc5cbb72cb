"""Named jobs over the landed desk tables: each takes a session and the tables folder and returns a DataFrame."""

from trade_context.plans import batch
from trade_context.plans.workspace import new_run_folder, read_table, shared_folder

__all__ = ["batch", "new_run_folder", "read_table", "shared_folder"]
