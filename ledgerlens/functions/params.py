"""Report parameters: the company scope and the optional cutoff date.

A report is scoped by ``company_id`` (0 or None selects every account,
including accounts that belong to no company) and cut off by an optional
inclusive ``as_of`` date. Both are checked in Python before a plan is built,
so an unset parameter simply leaves its filter out of the plan.
"""

from __future__ import annotations

import re
from datetime import date, datetime

_DATE_ONLY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_DATE_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def normalize_company(company_id: int | None) -> int | None:
    """0 and None both mean "all companies"; anything else is one company."""
    if company_id is None:
        return None
    company_id = int(company_id)
    return None if company_id == 0 else company_id


def parse_as_of(value: date | datetime | str | None) -> date | None:
    """Turn a cutoff into a date, or None for "no cutoff".

    Accepts a ``date``, a ``datetime`` (its time of day is dropped), the empty
    string or None (no cutoff), ``YYYY-MM-DD`` and ``YYYY-MM-DD HH:MM:SS``.
    Anything else raises ``ValueError``.
    """
    if value is None:
        return None
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if not isinstance(value, str):
        raise ValueError(f"unsupported cutoff {value!r}")
    if value == "":
        return None
    if _DATE_ONLY.fullmatch(value):
        return datetime.strptime(value, "%Y-%m-%d").date()
    if _DATE_TIME.fullmatch(value):
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").date()
    raise ValueError(f"malformed cutoff {value!r}")
