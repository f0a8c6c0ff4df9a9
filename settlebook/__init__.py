"""Settlebook uses Spark to reconcile marketplace settlements with an ERP and post them."""

from settlebook.plans.close import Close, CloseOptions
from settlebook.plans.deliveries import close_delivery_folder, close_saved_statement
from settlebook.plans.run import run_close
from settlebook.rules import Accounts, Rules
from settlebook.session import build_session
from settlebook.sources.inputs import Inputs

__all__ = [
    "Accounts",
    "Close",
    "CloseOptions",
    "Inputs",
    "Rules",
    "build_session",
    "close_delivery_folder",
    "close_saved_statement",
    "run_close",
]
