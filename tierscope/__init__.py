"""Usage and cost analysis of object storage, based on object inventories and access logs."""

from tierscope.plans.report.catalog_views import register_views
from tierscope.plans.report.cost_report import prefix_cost_report, register_report
from tierscope.sources.access_logs import read_access_logs
from tierscope.sources.inventory_csv import CsvDialect, read_inventory

__all__ = [
    "CsvDialect",
    "prefix_cost_report",
    "read_access_logs",
    "read_inventory",
    "register_report",
    "register_views",
]
