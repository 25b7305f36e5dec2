"""Spark jobs that run a partner commission programme.

Partners report bookings, confirm them on monthly forms, are invoiced a commission and receive
reminders for late payments. ``plans`` contains read-only reports, ``jobs`` batch jobs that modify tables,
``streaming`` their incremental counterparts and ``models`` predictive models. All of them are built
from ``operators`` (DataFrame to DataFrame), ``functions`` (Column to Column) and ``sources``.
"""

from partnerledger.policy import Policy
from partnerledger.session import build_session
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.tables import open_tables

__all__ = ["Ledger", "Policy", "build_session", "open_tables"]
