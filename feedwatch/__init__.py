"""feedwatch: sales-feed freshness checks as composable Spark DataFrame jobs.

A roster of distributors must send a sales file every business day. The
library rolls up the log of received files, applies a business-day SLA with
exemptions, composes reminders for the late distributors, dispatches them
(dry run by default) and keeps an audit trail. Every step is a lazy
DataFrame transformation so Catalyst plans the whole check at once.
"""

__all__ = []
