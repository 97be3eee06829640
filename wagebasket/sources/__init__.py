"""Source table readers, result storage and exports."""

from wagebasket.sources.adapting import SchemaError
from wagebasket.sources.batches import BatchTable, values_in
from wagebasket.sources.database import Buckets, Database
from wagebasket.sources.results import CsvExport, ResultFolder
from wagebasket.sources.scratch import materialize, scratch_folder
from wagebasket.sources.tables import Sources, create_view
from wagebasket.sources.warehouse import Warehouse

__all__ = [
    "BatchTable",
    "Buckets",
    "CsvExport",
    "Database",
    "ResultFolder",
    "SchemaError",
    "Sources",
    "Warehouse",
    "create_view",
    "materialize",
    "scratch_folder",
    "values_in",
]
