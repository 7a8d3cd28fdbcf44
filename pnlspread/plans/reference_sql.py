"""Reference SQL (DuckDB dialect) stating what the allocation queries return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare with the Spark plans.  They are written
independently of the Spark code: shares and pieces are computed in 128-bit
integers (cents, micro-units, 1e-18 units) with explicit half-away-from-zero
division, so no floating point or engine decimal typing is involved.
"""

from __future__ import annotations

# Current uploads, clean current rows and ready datasets.
CURRENT = """
up as (
  select upload_id, owner, trim(fund) as fund, uploaded_at, landed_at,
         list_contains(list_transform(sheet_names, lambda x: replace(x, ' ', '')), 'TrancheData') as has_t,
         list_contains(list_transform(sheet_names, lambda x: replace(x, ' ', '')), 'PL') as has_p
  from fund_uploads),
cur_t as (
  select owner, fund, upload_id from (
    select *, row_number() over (partition by owner, fund order by uploaded_at desc, upload_id desc) rn
    from up where has_t) where rn = 1),
cur_p as (
  select owner, fund, upload_id from (
    select *, row_number() over (partition by owner, fund order by uploaded_at desc, upload_id desc) rn
    from up where has_p) where rn = 1),
ready as (select owner, fund from cur_t join cur_p using (owner, fund)),
tr as (
  select distinct c.owner, c.fund, r.upload_id, r.row_no, r.AllocationClass, r.AccountSegmentID,
         cast(round(r.AdjustedBeginningGross, 2) as decimal(15,2)) as AdjustedBeginningGross, r.TrancheTag
  from tranche_rows r join cur_t c using (upload_id)
  where r.AllocationClass is not null and r.AccountSegmentID is not null),
pr as (
  select distinct c.owner, c.fund, r.upload_id, r.row_no, r.AllocationClass, r.AllocationClassCode,
         r.LedgerAccount, r.Amount, r.Amount1, r.Amount2, r.Amount3
  from pl_rows r join cur_p c using (upload_id)
  where r.AllocationClass is not null and r.LedgerAccount is not null)
"""


def _scope(name: str, run: str, tranche_filter: str, amount: str, pl_filter: str) -> str:
    """CTEs ``{name}_*`` allocating ``amount`` over the filtered accounts of ready datasets.

    ``run`` is the SQL value of the run column (the scope code).
    """
    return f"""
{name}_acc as (
  select owner, fund, AllocationClass as pool, AccountSegmentID,
         sum(AdjustedBeginningGross) as gross,
         cast(sum(AdjustedBeginningGross) * 100 as hugeint) as a
  from tr join ready using (owner, fund) where {tranche_filter}
  group by all),
{name}_tot as (
  select owner, fund, pool, cast(sum(gross) * 100 as hugeint) as t from {name}_acc group by all),
{name}_ep0 as (
  select c.*, case when p.t is null or p.t = 0 or c.a is null then null
    else sign(c.a) * sign(p.t) * ((2 * abs(c.a) * cast(1000000000000000000 as hugeint) + abs(p.t)) // (2 * abs(p.t)))
    end as n
  from {name}_acc c join {name}_tot p using (owner, fund, pool)),
{name}_hold as (
  select owner, fund, pool, AccountSegmentID as holder,
         cast(1000000000000000000 as hugeint) - s as miss from (
    select *, row_number() over (partition by owner, fund, pool order by n desc, AccountSegmentID) rn,
           sum(n) over (partition by owner, fund, pool) s
    from {name}_ep0 where n is not null) where rn = 1),
{name}_ep as (
  select e.owner, e.fund, e.pool, e.AccountSegmentID, e.gross,
         case when h.holder is not null then e.n + h.miss else e.n end as n,
         h.holder is not null as is_holder
  from {name}_ep0 e left join {name}_hold h
    on e.owner = h.owner and e.fund = h.fund and e.pool = h.pool and e.AccountSegmentID = h.holder),
{name}_lines as (
  select owner, fund, lower(AllocationClass) as cls, AllocationClassCode as code, LedgerAccount as ledger,
         sum(round(coalesce({amount}, 0), 6)) as amount
  from pr join ready using (owner, fund) where {pl_filter}
  group by all),
{name}_pieces as (
  select e.owner, e.fund, e.pool, lower(e.pool) as cls, l.code, coalesce(l.ledger, '0') as ledger,
         e.AccountSegmentID, e.gross, e.n, e.is_holder, l.amount, l.ledger is not null as has_line,
         case when l.ledger is null or e.n is null then 0
           else sign(cast(l.amount * 1000000 as hugeint) * e.n)
                * ((abs(cast(l.amount * 1000000 as hugeint) * e.n) + cast('5000000000000000000000' as hugeint))
                   // cast('10000000000000000000000' as hugeint)) end as cents
  from {name}_ep e left join {name}_lines l
    on e.owner = l.owner and e.fund = l.fund and lower(e.pool) = l.cls),
{name}_recon as (
  select owner, fund, cls, code, ledger, sum(cents) as sum_cents, max(amount) as amount
  from {name}_pieces where has_line group by all),
{name}_out as (
  select p.owner, p.fund, {run} as alloc_type, p.pool, p.cls as AllocationClass, p.code as AllocationClassCode,
         p.AccountSegmentID, cast(p.gross as decimal(25,2)) as AdjustedBeginningGross,
         p.n as ep_units, p.ledger as LedgerAccount, p.cents as actual_cents,
         r.sum_cents as sum_cents,
         round(r.amount, 2) as LedgerAmount,
         round(r.amount - cast(r.sum_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)), 2) as LedgerAmountDiff,
         p.is_holder
  from {name}_pieces p left join {name}_recon r
    on p.has_line and p.owner = r.owner and p.fund = r.fund and p.cls = r.cls
       and p.code is not distinct from r.code and p.ledger = r.ledger)
"""


# Final projection: EP as an exact 18-decimal string, money as decimal(18,2).
_PROJECT = """
select owner, fund, {alloc} pool, AllocationClass, AllocationClassCode, AccountSegmentID, AdjustedBeginningGross,
  case when ep_units is null then null
       else cast(cast(ep_units as decimal(38,0)) * cast('0.000000000000000001' as decimal(18,18)) as decimal(38,18))
  end as EP,
  LedgerAccount,
  cast(cast(actual_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) as decimal(18,2)) as Actual,
  cast(cast(sum_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) as decimal(18,2)) as AllocatedPLSUM,
  cast(LedgerAmount as decimal(18,2)) as LedgerAmount,
  cast(LedgerAmountDiff as decimal(18,2)) as LedgerAmountDiff,
  cast(case when is_holder then cast(actual_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) + LedgerAmountDiff
            else cast(actual_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) end as decimal(18,2)) as AllocatedPL
from {src}
"""

MASTER_CTE = _scope("m", "0", "true", "Amount", "true")
ONSHORE_CTE = _scope("o", "1", "TrancheTag = 1", "Amount1", "coalesce(Amount1, 0) <> 0")
OFFSHORE_CTE = _scope("f", "2", "TrancheTag = 2", "Amount2", "coalesce(Amount2, 0) <> 0")
UNTAGGED_CTE = _scope("u", "0", "coalesce(TrancheTag, 0) = 0", "Amount3", "coalesce(Amount3, 0) <> 0")

ALLOCATION_MASTER_SQL = "with" + CURRENT + "," + MASTER_CTE + _PROJECT.format(alloc="", src="m_out")
ALLOCATION_ONSHORE_SQL = "with" + CURRENT + "," + ONSHORE_CTE + _PROJECT.format(alloc="", src="o_out")
ALLOCATION_OFFSHORE_SQL = "with" + CURRENT + "," + OFFSHORE_CTE + _PROJECT.format(alloc="", src="f_out")
ALLOCATION_MASTER_UNTAGGED_SQL = "with" + CURRENT + "," + UNTAGGED_CTE + _PROJECT.format(alloc="", src="u_out")

THREE_CTE = (
    "with"
    + CURRENT
    + ","
    + MASTER_CTE
    + ","
    + ONSHORE_CTE
    + ","
    + OFFSHORE_CTE
    + ", three_out as (select * from m_out union all select * from o_out union all select * from f_out)"
)
ALLOCATION_THREE_SQL = THREE_CTE + _PROJECT.format(alloc="alloc_type,", src="three_out")

LOAD_CURRENT_TRANCHE_SQL = "with" + CURRENT + "select * from tr"
LOAD_CURRENT_PL_SQL = "with" + CURRENT + "select * from pr"

CLASS_GROSS_SQL = (
    "with" + CURRENT + "select owner, fund, AllocationClass, "
    "cast(sum(AdjustedBeginningGross) as decimal(25,2)) as AdjustedBeginningGross from tr group by all"
)

PL_PREPARED_SQL = (
    "with" + CURRENT + "select owner, fund, lower(AllocationClass) as AllocationClass, AllocationClassCode, "
    "LedgerAccount, cast(sum(round(coalesce(Amount, 0), 6)) as decimal(38,6)) as Amount from pr group by all"
)

LEDGER_RECONCILE_SQL = (
    "with"
    + CURRENT
    + ","
    + MASTER_CTE
    + """
select owner, fund, cls as AllocationClass, code as AllocationClassCode, ledger as LedgerAccount,
  cast(cast(sum_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) as decimal(18,2)) as AllocatedPLSUM,
  cast(round(amount, 2) as decimal(18,2)) as LedgerAmount,
  cast(round(amount - cast(sum_cents as decimal(38,0)) * cast('0.01' as decimal(2,2)), 2) as decimal(18,2))
    as LedgerAmountDiff
from m_recon
"""
)

# The three scopes' rows, numbered in class and ledger order within each dataset and scope.
ALLOCATION_ORDERED_SQL = f"""
select *, row_number() over (
  partition by owner, fund, alloc_type
  order by encode(AllocationClass), encode(LedgerAccount), AccountSegmentID, encode(pool),
           encode(AllocationClassCode) nulls first) as position
from ({ALLOCATION_THREE_SQL})
"""

ALLOCATION_SQL = {
    "allocation_master": ALLOCATION_MASTER_SQL,
    "allocation_onshore": ALLOCATION_ONSHORE_SQL,
    "allocation_offshore": ALLOCATION_OFFSHORE_SQL,
    "allocation_master_untagged": ALLOCATION_MASTER_UNTAGGED_SQL,
    "class_gross": CLASS_GROSS_SQL,
    "pl_prepared": PL_PREPARED_SQL,
    "ledger_reconcile": LEDGER_RECONCILE_SQL,
}


def _selection(where: str) -> str:
    return "with" + CURRENT + f"select * from tr where {where}"


def _amounts(column: str) -> str:
    return (
        "with" + CURRENT + "select owner, fund, upload_id, row_no, AllocationClass, AllocationClassCode, "
        f"LedgerAccount, {column} as Amount from pr where coalesce({column}, 0) <> 0"
    )


# Shares of every dataset with a current TrancheData sheet (ready or not).
SHARES = """,
acc as (
  select owner, fund, AllocationClass, AccountSegmentID, sum(AdjustedBeginningGross) as gross,
         cast(sum(AdjustedBeginningGross) * 100 as hugeint) as a
  from tr group by all),
tot as (select owner, fund, AllocationClass, cast(sum(gross) * 100 as hugeint) as t from acc group by all),
ep0 as (
  select c.*, case when p.t is null or p.t = 0 or c.a is null then null
    else sign(c.a) * sign(p.t) * ((2 * abs(c.a) * cast(1000000000000000000 as hugeint) + abs(p.t)) // (2 * abs(p.t)))
    end as n
  from acc c join tot p using (owner, fund, AllocationClass)),
stats as (
  select owner, fund, AllocationClass, sum(n) as s from ep0 group by all),
hold as (
  select owner, fund, AllocationClass, AccountSegmentID as holder, n as maxn from (
    select *, row_number() over (partition by owner, fund, AllocationClass order by n desc, AccountSegmentID) rn
    from ep0 where n is not null) where rn = 1),
fin as (
  select e.owner, e.fund, e.AllocationClass, e.AccountSegmentID, e.gross,
    case when h.holder is not null then e.n + cast(1000000000000000000 as hugeint) - s.s else e.n end as n,
    h.holder is not null as IsHolder
  from ep0 e join stats s using (owner, fund, AllocationClass)
  left join hold h on e.owner = h.owner and e.fund = h.fund and e.AllocationClass = h.AllocationClass
    and e.AccountSegmentID = h.holder)
"""


def _units(expr: str) -> str:
    """An integer count of 1e-18 units as decimal(38,18)."""
    return (
        f"cast(cast({expr} as decimal(38,0)) * cast('0.000000000000000001' as decimal(18,18)) as decimal(38,18))"
    )


CLASS_SHARE_SQL = (
    "with" + CURRENT + SHARES
    + f"select owner, fund, AllocationClass, AccountSegmentID, cast(gross as decimal(25,2)) as AdjustedBeginningGross, "
    f"{_units('n')} as EP from ep0"
)
SHARE_RESIDUAL_SQL = (
    "with" + CURRENT + SHARES
    + f"select owner, fund, AllocationClass, {_units('s')} as EPSUM, "
    f"{_units('cast(1000000000000000000 as hugeint) - s')} as Diff from stats"
)
SHARE_HOLDER_SQL = (
    "with" + CURRENT + SHARES
    + f"select h.owner, h.fund, h.AllocationClass, h.holder as HolderAccount, {_units('h.maxn')} as MAXEP, "
    f"{_units('h.maxn + cast(1000000000000000000 as hugeint) - s.s')} as FinalMaxEp "
    "from hold h join stats s using (owner, fund, AllocationClass)"
)
SHARE_NORMALISED_SQL = (
    "with" + CURRENT + SHARES
    + "select owner, fund, AllocationClass, AccountSegmentID, cast(gross as decimal(25,2)) as AdjustedBeginningGross, "
    f"{_units('n')} as EP, IsHolder from fin"
)
CHECK_SHARE_SUM_SQL = (
    "with" + CURRENT + SHARES
    + f"select owner, fund, AllocationClass, {_units('sum(n)')} as EPSUM from fin group by all "
    "having sum(n) is null or sum(n) <> cast(1000000000000000000 as hugeint)"
)
PL_ALLOCATED_SQL = (
    "with" + CURRENT + "," + MASTER_CTE
    + f"select owner, fund, pool, cls as AllocationClass, code as AllocationClassCode, ledger as LedgerAccount, "
    f"AccountSegmentID, {_units('n')} as EP, "
    "cast(cast(cents as decimal(38,0)) * cast('0.01' as decimal(2,2)) as decimal(18,2)) as Actual from m_pieces"
)

ALLOCATION_SQL.update(
    {
        "tranche_master_untagged": _selection("coalesce(TrancheTag, 0) = 0"),
        "tranche_onshore": _selection("TrancheTag = 1"),
        "tranche_offshore": _selection("TrancheTag = 2"),
        "pl_onshore": _amounts("Amount1"),
        "pl_offshore": _amounts("Amount2"),
        "pl_master_amount3": _amounts("Amount3"),
        "class_share": CLASS_SHARE_SQL,
        "share_residual": SHARE_RESIDUAL_SQL,
        "share_holder": SHARE_HOLDER_SQL,
        "share_normalised": SHARE_NORMALISED_SQL,
        "pl_allocated": PL_ALLOCATED_SQL,
    }
)
