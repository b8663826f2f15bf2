"""Masking and row-visibility expressions for an explicit principal.

A principal is a user name and a set of groups.  Group membership is a
literal in the expression, so Catalyst folds the admin branch away and the
mask costs one projection.  Every mask returns NULL for NULL.  These
expressions produce governed views; they do not stop anyone from reading the
underlying files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.functions.columns import col_of

ADMIN_GROUPS = frozenset({"security_admins", "data_governance_admins"})
STARS = "********"

# Groups that may see each sales region.
REGION_GROUPS = {"sales_west": "WEST", "sales_east": "EAST", "sales_north": "NORTH", "sales_south": "SOUTH"}
# Groups that may see each country of payments.
COUNTRY_GROUPS = {"finance_india": "INDIA", "finance_us": "USA", "finance_europe": "UK"}
# Groups that may see each department of employees.
DEPARTMENT_GROUPS = {"hr_recruitment": "RECRUITMENT", "hr_payroll": "PAYROLL", "hr_operations": "OPERATIONS"}


@dataclass(frozen=True)
class Principal:
    user: str
    groups: frozenset[str] = field(default_factory=frozenset)

    @classmethod
    def of(cls, user: str, *groups: str) -> "Principal":
        return cls(user, frozenset(groups))

    def in_any(self, *groups: str) -> bool:
        return bool(self.groups & set(groups))

    @property
    def is_admin(self) -> bool:
        return bool(self.groups & ADMIN_GROUPS)


def _clear_or(c: Column, clear: bool, masked: Column) -> Column:
    return c if clear else F.when(c.isNull(), F.lit(None).cast("string")).otherwise(masked)


def mask_email(c: str | Column, p: Principal) -> Column:
    """First character, eight stars and ``@domain``; only stars when the value has no such shape."""
    c = col_of(c)
    shaped = c.rlike(r"^.[^@]*@")
    masked = F.when(shaped, F.regexp_replace(c, r"^(.)[^@]*(@.*)$", r"$1" + STARS + r"$2")).otherwise(F.lit(STARS))
    return _clear_or(c, p.is_admin, masked)


def mask_phone(c: str | Column, p: Principal) -> Column:
    """First two characters, six stars and the last two; six stars alone up to length 4."""
    c = col_of(c)
    masked = F.when(F.length(c) <= 4, F.lit("******")).otherwise(
        F.concat(F.substring(c, 1, 2), F.lit("******"), F.substring(c, -2, 2))
    )
    return _clear_or(c, p.is_admin, masked)


def mask_date_of_birth(c: str | Column, p: Principal) -> Column:
    """1 January of the same year."""
    c = col_of(c)
    return c if p.is_admin else F.make_date(F.year(c), F.lit(1), F.lit(1))


def mask_salary(c: str | Column, p: Principal) -> Column:
    """Clear for security admins, rounded half-up to 10,000 for HR analysts, else NULL."""
    c = col_of(c)
    if p.in_any("security_admins"):
        return c
    if p.in_any("hr_analysts"):
        return F.round(c, -4).cast("decimal(18,2)")
    return F.lit(None).cast("decimal(18,2)")


def mask_card_last4(c: str | Column, p: Principal) -> Column:
    c = col_of(c)
    return _clear_or(c, p.in_any("security_admins"), F.lit("****"))


def mask_customer_id(c: str | Column, p: Principal) -> Column:
    c = col_of(c)
    return _clear_or(c, p.in_any("security_admins", "data_engineers"), F.lit("CUST****"))


def mask_financial_amount(c: str | Column, p: Principal) -> Column:
    c = col_of(c)
    if p.in_any("security_admins", "finance_analysts"):
        return c
    return F.lit(None).cast("decimal(18,2)")


def visible_by_group(c: str | Column, grants: dict[str, str], p: Principal) -> Column:
    """Row predicate: admins see all rows, others the values granted to their groups."""
    if p.is_admin:
        return F.lit(True)
    values = sorted({v for g, v in grants.items() if g in p.groups})
    if not values:
        return F.lit(False)
    return F.coalesce(col_of(c).isin(*values), F.lit(False))
