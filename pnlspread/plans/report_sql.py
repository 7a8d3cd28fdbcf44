"""Reference SQL (DuckDB dialect) for the combined reports and report serving.

Built on the scoped allocations of :mod:`pnlspread.plans.reference_sql`; the
three scopes are lined up with plain self-joins here, independently of the
single aggregation the Spark plans use.
"""

from __future__ import annotations

from pnlspread.plans.reference_sql import THREE_CTE, _PROJECT

_T3 = THREE_CTE + ", t3 as (" + _PROJECT.format(alloc="alloc_type,", src="three_out") + ")"


def _side_by_side(amount: str, keep_sentinel: bool) -> str:
    where = "m.alloc_type = 0" + ("" if keep_sentinel else " and m.LedgerAccount <> '0'")
    return f"""
select m.owner, m.fund, m.pool, m.AllocationClass, m.AllocationClassCode, m.LedgerAccount, m.AccountSegmentID,
  m.EP as MasterEP, o.EP as OnshoreEP, f.EP as OffshoreEP,
  cast(coalesce(m.{amount}, 0) as decimal(18,2)) as MasterAllocatedPL,
  cast(coalesce(o.{amount}, 0) as decimal(18,2)) as OnShoreAllocatedPL,
  cast(coalesce(f.{amount}, 0) as decimal(18,2)) as OffShoreAllocatedPL,
  cast(coalesce(m.{amount}, 0) + coalesce(o.{amount}, 0) + coalesce(f.{amount}, 0) as decimal(18,2))
    as TotalAllocatedPL
from t3 m
left join t3 o on o.alloc_type = 1 and o.owner = m.owner and o.fund = m.fund and o.pool = m.pool
  and o.LedgerAccount = m.LedgerAccount and o.AccountSegmentID = m.AccountSegmentID
  and o.AllocationClassCode = m.AllocationClassCode
left join t3 f on f.alloc_type = 2 and f.owner = m.owner and f.fund = m.fund and f.pool = m.pool
  and f.LedgerAccount = m.LedgerAccount and f.AccountSegmentID = m.AccountSegmentID
  and f.AllocationClassCode = m.AllocationClassCode
where {where}
"""


COMBINED_DETAIL_SQL = _T3 + _side_by_side("AllocatedPL", keep_sentinel=False)
COMBINED_DETAIL_ACTUAL_SQL = _T3 + _side_by_side("Actual", keep_sentinel=True)

_DETAIL = _T3 + ", cd as (" + _side_by_side("AllocatedPL", keep_sentinel=False) + ")"

COMBINED_SUMMARY_SQL = (
    _DETAIL
    + """
select owner, fund, AllocationClass, AllocationClassCode, AccountSegmentID,
  cast(sum(MasterAllocatedPL) as decimal(28,2)) as MasterAllocatedPL,
  cast(sum(OnShoreAllocatedPL) as decimal(28,2)) as OnShoreAllocatedPL,
  cast(sum(OffShoreAllocatedPL) as decimal(28,2)) as OffShoreAllocatedPL,
  cast(sum(TotalAllocatedPL) as decimal(28,2)) as TotalAllocatedPL
from cd group by all
"""
)

COMBINED_PL_SQL = (
    _DETAIL
    + """
select owner, fund, AllocationClass, AllocationClassCode, LedgerAccount,
  cast(sum(MasterAllocatedPL) + sum(OnShoreAllocatedPL) + sum(OffShoreAllocatedPL) as decimal(28,2)) as TOTALPNL
from cd group by all
"""
)

REPORT_TOP100_SQL = (
    _DETAIL
    + """
select * from (
  select owner, fund,
    cast(row_number() over (partition by owner, fund order by AllocationClass collate "binary",
         LedgerAccount collate "binary", AccountSegmentID, pool collate "binary",
         AllocationClassCode collate "binary" nulls first) as integer) as position,
    pool, AllocationClass, AllocationClassCode, LedgerAccount, AccountSegmentID,
    MasterAllocatedPL, OnShoreAllocatedPL, OffShoreAllocatedPL, TotalAllocatedPL
  from cd) where position <= 100
"""
)

FILTER_OPTIONS_CLASSES_SQL = (
    _DETAIL
    + """
select owner, fund, AllocationClass,
  cast(row_number() over (partition by owner, fund order by AllocationClass collate "binary") as integer) as sort_order
from (select distinct owner, fund, AllocationClass from cd where AllocationClass is not null)
"""
)

FILTER_OPTIONS_LEDGERS_SQL = (
    _DETAIL + "select distinct owner, fund, LedgerAccount from cd where LedgerAccount is not null"
)

REPORT_FILTER_DETAIL_SQL = (
    _DETAIL
    + """
select r.request_id, cd.pool, cd.AllocationClass, cd.AllocationClassCode, cd.LedgerAccount, cd.AccountSegmentID,
  cd.MasterAllocatedPL, cd.OnShoreAllocatedPL, cd.OffShoreAllocatedPL, cd.TotalAllocatedPL
from report_requests r join cd on cd.owner = r.owner and cd.fund = trim(r.fund)
where r.report = 'Combined Detail' and r.pivot_type is null
  and (r.classes is null or list_contains(r.classes, cd.AllocationClass))
  and (r.ledgers is null or list_contains(r.ledgers, cd.LedgerAccount))
"""
)

REPORT_FILTER_CLASS_SQL = (
    _DETAIL
    + """, cs as (
select owner, fund, AllocationClass, AllocationClassCode, AccountSegmentID,
  cast(sum(MasterAllocatedPL) as decimal(28,2)) as MasterAllocatedPL,
  cast(sum(OnShoreAllocatedPL) as decimal(28,2)) as OnShoreAllocatedPL,
  cast(sum(OffShoreAllocatedPL) as decimal(28,2)) as OffShoreAllocatedPL,
  cast(sum(TotalAllocatedPL) as decimal(28,2)) as TotalAllocatedPL
from cd group by all)
select r.request_id, cs.AllocationClass, cs.AllocationClassCode, cs.AccountSegmentID,
  cs.MasterAllocatedPL, cs.OnShoreAllocatedPL, cs.OffShoreAllocatedPL, cs.TotalAllocatedPL
from report_requests r join cs on cs.owner = r.owner and cs.fund = trim(r.fund)
where r.report = 'Combined Summary'
  and (r.classes is null or list_contains(r.classes, cs.AllocationClass))
"""
)

REPORT_SQL = {
    "combined_detail": COMBINED_DETAIL_SQL,
    "combined_detail_actual": COMBINED_DETAIL_ACTUAL_SQL,
    "combined_summary": COMBINED_SUMMARY_SQL,
    "combined_pl": COMBINED_PL_SQL,
    "report_top100": REPORT_TOP100_SQL,
    "filter_options_classes": FILTER_OPTIONS_CLASSES_SQL,
    "filter_options_ledgers": FILTER_OPTIONS_LEDGERS_SQL,
    "report_filter_detail": REPORT_FILTER_DETAIL_SQL,
    "report_filter_class": REPORT_FILTER_CLASS_SQL,
}
