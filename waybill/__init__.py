"""Transfer data in self-describing packets on Spark and verify its integrity on arrival."""

from waybill.errors import CheckFailed, DefinitionError
from waybill.model import FieldType, LoadMode, StreamSpec
from waybill.plans.exchange import Exchange
from waybill.plans.import_run import ImportRun, Status, run_import

__all__ = [
    "CheckFailed",
    "DefinitionError",
    "Exchange",
    "FieldType",
    "ImportRun",
    "LoadMode",
    "Status",
    "StreamSpec",
    "run_import",
]
