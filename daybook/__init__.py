"""Daybook: layered daily loads of sales-order change feeds on Apache Spark."""

import logging

from daybook.datasets import ITEMS, ORDERS, RETURNS, Dataset
from daybook.lake import Lake
from daybook.session import build_session

__all__ = ["ITEMS", "ORDERS", "RETURNS", "Dataset", "Lake", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
