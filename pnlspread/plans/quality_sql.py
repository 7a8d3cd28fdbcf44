"""Reference SQL (DuckDB dialect) for the upload-log, history and quality queries."""

from __future__ import annotations

from pnlspread.plans.reference_sql import CHECK_SHARE_SUM_SQL, CURRENT, THREE_CTE, _PROJECT

_SHEETS = """
sheets as (
  select u.upload_id, u.owner, trim(u.fund) as fund, s.sheet, u.uploaded_at, u.landed_at
  from fund_uploads u,
       (values ('TrancheData'), ('PL')) s(sheet)
  where list_contains(list_transform(u.sheet_names, lambda x: replace(x, ' ', '')), s.sheet))
"""

LIST_FUNDS_SQL = """
select owner, trim(fund) as fund, min(uploaded_at) as first_upload, max(uploaded_at) as last_upload,
  count(distinct upload_id) as uploads
from fund_uploads group by all
"""

FUND_READINESS_SQL = """
select owner, fund, has_tranche, has_pl, has_tranche and has_pl as ready from (
  select owner, trim(fund) as fund,
    bool_or(list_contains(list_transform(sheet_names, lambda x: replace(x, ' ', '')), 'TrancheData')) as has_tranche,
    bool_or(list_contains(list_transform(sheet_names, lambda x: replace(x, ' ', '')), 'PL')) as has_pl
  from fund_uploads group by all)
"""

CHECK_UNKNOWN_SHEETS_SQL = """
select distinct upload_id, owner, trim(fund) as fund, sheet_name
from (select upload_id, owner, fund, unnest(sheet_names) as sheet_name from fund_uploads)
where replace(sheet_name, ' ', '') not in ('TrancheData', 'PL')
"""

QUARANTINE_ROWS_SQL = """
select distinct 'TrancheData' as sheet, upload_id, row_no,
  case when AllocationClass is null then 'no class' when AccountSegmentID is null then 'no account'
       when AdjustedBeginningGross is null then 'no gross' else 'bad tag' end as reason
from tranche_rows
where AllocationClass is null or AccountSegmentID is null or AdjustedBeginningGross is null
   or (TrancheTag is not null and TrancheTag not in (0, 1, 2))
union all
select distinct 'PL', upload_id, row_no,
  case when AllocationClass is null then 'no class' when LedgerAccount is null then 'no ledger'
       else 'no amount' end
from pl_rows
where AllocationClass is null or LedgerAccount is null or Amount is null
"""

UPLOAD_HISTORY_SQL = (
    "with"
    + _SHEETS
    + """
select owner, fund, sheet, upload_id, uploaded_at,
  cast(row_number() over (partition by owner, fund, sheet order by uploaded_at, upload_id) as integer) as version,
  lead(upload_id) over (partition by owner, fund, sheet order by uploaded_at, upload_id) is null as current,
  lead(upload_id) over (partition by owner, fund, sheet order by uploaded_at, upload_id) as superseded_by
from sheets
"""
)

LATE_UPLOADS_SQL = (
    "with"
    + _SHEETS
    + """
select u.owner, u.fund, u.sheet, u.upload_id,
  arg_min(v.upload_id, (v.landed_at, v.upload_id)) as newer_upload,
  cast(floor((epoch_us(u.landed_at) - epoch_us(u.uploaded_at)) / 1000000) as bigint) as lag_seconds
from sheets u join sheets v
  on u.owner = v.owner and u.fund = v.fund and u.sheet = v.sheet
 and (v.uploaded_at > u.uploaded_at or (v.uploaded_at = u.uploaded_at and v.upload_id > u.upload_id))
 and v.landed_at < u.landed_at
group by u.owner, u.fund, u.sheet, u.upload_id, u.landed_at, u.uploaded_at
"""
)

MISFILED_UPLOADS_SQL = (
    "with"
    + _SHEETS
    + """,
log as (
  select *, row_number() over same_dataset as version, lead(upload_id) over same_dataset is null as current
  from sheets where sheet = 'TrancheData' window same_dataset as (partition by owner, fund order by uploaded_at, upload_id)),
held as (select distinct upload_id, AccountSegmentID from tranche_rows where AccountSegmentID is not null),
shared as (
  select l.upload_id, e.owner, e.fund, count(distinct h.AccountSegmentID) as n,
    l.owner = e.owner and l.fund = e.fund as own
  from log l join held h using (upload_id) join held g on g.AccountSegmentID = h.AccountSegmentID
    join log e on e.upload_id = g.upload_id and (e.uploaded_at, e.upload_id) < (l.uploaded_at, l.upload_id)
  group by all),
others as (
  select * from shared where not own
  qualify row_number() over (partition by upload_id order by n desc, owner, fund) = 1)
select l.upload_id, l.owner, l.fund, l.version, l.current, count(*) as accounts,
  coalesce(any_value(s.n), 0) as known, any_value(o.owner) as other_owner, any_value(o.fund) as other_fund,
  coalesce(any_value(o.n), 0) as other_known
from log l join held using (upload_id)
  left join shared s on s.upload_id = l.upload_id and s.own left join others o on o.upload_id = l.upload_id
group by l.upload_id, l.owner, l.fund, l.version, l.current
"""
)

_ASOF = (
    "with"
    + _SHEETS
    + """,
req_asof as (
  select r.request_id, r.owner, trim(r.fund) as fund,
    (select arg_max(s.upload_id, (s.uploaded_at, s.upload_id)) from sheets s
      where s.owner = r.owner and s.fund = trim(r.fund) and s.sheet = 'TrancheData'
        and s.uploaded_at <= r.requested_at) as tranche_upload,
    (select arg_max(s.upload_id, (s.uploaded_at, s.upload_id)) from sheets s
      where s.owner = r.owner and s.fund = trim(r.fund) and s.sheet = 'PL'
        and s.uploaded_at <= r.requested_at) as pl_upload,
    r.requested_at
  from run_requests r)
"""
)

CURRENT_UPLOADS_ASOF_SQL = (
    _ASOF
    + """
select request_id, owner, fund, tranche_upload, pl_upload,
  tranche_upload is not null and pl_upload is not null as ready
from req_asof
"""
)

RESTATEMENT_CANDIDATES_SQL = (
    _ASOF
    + """,
per_sheet as (
  select request_id, 'TrancheData' as sheet, owner, fund, tranche_upload as upload_id, requested_at from req_asof
  union all
  select request_id, 'PL', owner, fund, pl_upload, requested_at from req_asof)
select p.request_id, p.sheet, p.owner, p.fund, p.upload_id,
  cast(floor((epoch_us(u.landed_at) - epoch_us(p.requested_at)) / 1000000) as bigint) as landed_late_by_seconds
from per_sheet p join fund_uploads u on u.upload_id = p.upload_id
where u.landed_at > p.requested_at
"""
)

CHECK_UNALLOCATED_PL_SQL = (
    "with"
    + CURRENT
    + """,
lines as (
  select owner, fund, lower(AllocationClass) as AllocationClass, AllocationClassCode, LedgerAccount,
    cast(sum(round(coalesce(Amount, 0), 6)) as decimal(38,6)) as Amount
  from pr join ready using (owner, fund) group by all)
select * from lines l
where not exists (select 1 from tr t where t.owner = l.owner and t.fund = l.fund
                  and lower(t.AllocationClass) = l.AllocationClass)
"""
)

CHECK_ZERO_GROSS_POOLS_SQL = (
    "with"
    + CURRENT
    + """,
pools as (
  select owner, fund, AllocationClass, count(distinct AccountSegmentID) as accounts,
    sum(AdjustedBeginningGross) as gross
  from tr group by all),
lines as (
  select owner, fund, lower(AllocationClass) as cls, AllocationClassCode, LedgerAccount,
    sum(round(coalesce(Amount, 0), 6)) as Amount
  from pr group by all)
select p.owner, p.fund, p.AllocationClass, p.accounts,
  (select count(*) from lines l where l.owner = p.owner and l.fund = p.fund and l.cls = lower(p.AllocationClass))
    as lines,
  cast(coalesce((select sum(Amount) from lines l where l.owner = p.owner and l.fund = p.fund
                 and l.cls = lower(p.AllocationClass)), 0) as decimal(38,6)) as unplaced
from pools p where p.gross is null or p.gross = 0
"""
)

CHECK_CLASS_CASE_CONFLICTS_SQL = (
    "with"
    + CURRENT
    + """
select owner, fund, lower(AllocationClass) as AllocationClass,
  list_sort(list_distinct(list(AllocationClass collate "binary"))) as variants
from tr group by all having count(distinct AllocationClass) >= 2
"""
)

CHECK_DUPLICATE_ACCOUNTS_SQL = (
    "with"
    + CURRENT
    + """
select owner, fund, AllocationClass, AccountSegmentID, count(distinct row_no) as rows,
  cast(sum(AdjustedBeginningGross) as decimal(25,2)) as gross
from tr group by all having count(distinct row_no) >= 2
"""
)

CHECK_CODE_CONFLICTS_SQL = (
    "with"
    + CURRENT
    + """
select owner, fund, lower(AllocationClass) as AllocationClass, LedgerAccount,
  coalesce(list_sort(list_distinct(list(AllocationClassCode collate "binary")
           filter (where AllocationClassCode is not null))), []) as codes,
  bool_or(AllocationClassCode is null) as has_null
from pr group by all
having count(distinct AllocationClassCode) + max(case when AllocationClassCode is null then 1 else 0 end) >= 2
"""
)

CHECK_PL_SPLIT_SQL = (
    "with"
    + CURRENT
    + """
select owner, fund, upload_id, row_no,
  cast(coalesce(Amount, 0) - (coalesce(Amount1, 0) + coalesce(Amount2, 0) + coalesce(Amount3, 0))
       as decimal(28,12)) as gap
from pr
where coalesce(Amount, 0) <> coalesce(Amount1, 0) + coalesce(Amount2, 0) + coalesce(Amount3, 0)
"""
)

_T3 = THREE_CTE + ", t3 as (" + _PROJECT.format(alloc="alloc_type,", src="three_out") + ")"

CHECK_RECONCILIATION_SQL = (
    _T3
    + """
select * from (
  select owner, fund, alloc_type, AllocationClass, AllocationClassCode, LedgerAccount,
    cast(sum(coalesce(AllocatedPL, 0)) as decimal(28,2)) as allocated,
    max(LedgerAmount) as LedgerAmount,
    cast(max(LedgerAmount) - sum(coalesce(AllocatedPL, 0)) as decimal(29,2)) as gap
  from t3 where LedgerAccount <> '0' group by all)
where gap <> 0
"""
)

SCOPE_TOTALS_SQL = (
    _T3
    + """
select owner, fund, alloc_type,
  (select count(*) from (select distinct pool, AccountSegmentID from t3 x
     where x.owner = g.owner and x.fund = g.fund and x.alloc_type = g.alloc_type)) as accounts,
  count(*) filter (where LedgerAccount <> '0') as lines,
  cast(sum(alloc) as decimal(28,2)) as allocated,
  cast(coalesce(sum(ledger) filter (where LedgerAccount <> '0'), 0) as decimal(28,2)) as ledger,
  cast(coalesce(sum(ledger) filter (where LedgerAccount <> '0'), 0) - sum(alloc) as decimal(29,2)) as gap
from (select owner, fund, alloc_type, AllocationClass, AllocationClassCode, LedgerAccount,
        max(LedgerAmount) as ledger, sum(coalesce(AllocatedPL, 0)) as alloc
      from t3 group by all) g
group by all
"""
)

QUALITY_SQL = {
    "list_funds": LIST_FUNDS_SQL,
    "fund_readiness": FUND_READINESS_SQL,
    "check_unknown_sheets": CHECK_UNKNOWN_SHEETS_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "upload_history": UPLOAD_HISTORY_SQL,
    "late_uploads": LATE_UPLOADS_SQL,
    "misfiled_uploads": MISFILED_UPLOADS_SQL,
    "current_uploads_asof": CURRENT_UPLOADS_ASOF_SQL,
    "restatement_candidates": RESTATEMENT_CANDIDATES_SQL,
    "check_unallocated_pl": CHECK_UNALLOCATED_PL_SQL,
    "check_zero_gross_pools": CHECK_ZERO_GROSS_POOLS_SQL,
    "check_class_case_conflicts": CHECK_CLASS_CASE_CONFLICTS_SQL,
    "check_duplicate_accounts": CHECK_DUPLICATE_ACCOUNTS_SQL,
    "check_code_conflicts": CHECK_CODE_CONFLICTS_SQL,
    "check_pl_split": CHECK_PL_SPLIT_SQL,
    "check_reconciliation": CHECK_RECONCILIATION_SQL,
    "scope_totals": SCOPE_TOTALS_SQL,
}

TRANCHE_UPLOAD_CHANGES_SQL = (
    "with"
    + _SHEETS
    + """,
ver as (
  select owner, fund, upload_id,
    lag(upload_id) over (partition by owner, fund order by uploaded_at, upload_id) as prev_upload_id
  from sheets where sheet = 'TrancheData'),
rows_ as (
  select distinct upload_id, row_no, AllocationClass, AccountSegmentID,
    cast(round(AdjustedBeginningGross, 2) as decimal(15,2)) as g
  from tranche_rows where AllocationClass is not null and AccountSegmentID is not null),
acc as (
  select upload_id, AllocationClass, AccountSegmentID, cast(sum(g) as decimal(25,2)) as gross
  from rows_ group by all),
newside as (
  select v.owner, v.fund, v.upload_id, v.prev_upload_id, a.AllocationClass, a.AccountSegmentID, a.gross
  from ver v join acc a on a.upload_id = v.upload_id where v.prev_upload_id is not null),
oldside as (
  select v.owner, v.fund, v.upload_id, v.prev_upload_id, a.AllocationClass, a.AccountSegmentID, a.gross
  from ver v join acc a on a.upload_id = v.prev_upload_id where v.prev_upload_id is not null)
select coalesce(n.owner, o.owner) as owner, coalesce(n.fund, o.fund) as fund,
  coalesce(n.upload_id, o.upload_id) as upload_id, coalesce(n.prev_upload_id, o.prev_upload_id) as prev_upload_id,
  coalesce(n.AllocationClass, o.AllocationClass) as AllocationClass,
  coalesce(n.AccountSegmentID, o.AccountSegmentID) as AccountSegmentID,
  case when o.AccountSegmentID is null then 'added' when n.AccountSegmentID is null then 'removed'
       else 'changed' end as change,
  o.gross as old_gross, n.gross as new_gross
from newside n full join oldside o
  on n.upload_id = o.upload_id and n.AllocationClass = o.AllocationClass and n.AccountSegmentID = o.AccountSegmentID
where o.AccountSegmentID is null or n.AccountSegmentID is null or o.gross is distinct from n.gross
"""
)

QUALITY_SQL["check_share_sum"] = CHECK_SHARE_SUM_SQL
QUALITY_SQL["tranche_upload_changes"] = TRANCHE_UPLOAD_CHANGES_SQL
