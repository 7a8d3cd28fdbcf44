"""Reference SQL (DuckDB dialect) for the earlier residual policy.

Shares are computed as integers in 1e-28 units (split into two 14-digit
steps so 128-bit integers never overflow), rounded half away from zero to
1e-18, then repaired on the holder as in the current policy.  Pieces are
(line in cents) x share in 1e-20 units, rounded to 1e-12.
"""

from __future__ import annotations

from pnlspread.plans.reference_sql import CURRENT

_E14 = "cast(100000000000000 as hugeint)"
_E28 = "cast('10000000000000000000000000000' as hugeint)"


def _scope_v1(name: str, run: str, tranche_filter: str, amount: str, pl_filter: str) -> str:
    return f"""
{name}_acc as (
  select owner, fund, AllocationClass as pool, AccountSegmentID,
         sum(AdjustedBeginningGross) as gross,
         cast(sum(AdjustedBeginningGross) * 100 as hugeint) as a
  from tr join ready using (owner, fund) where {tranche_filter}
  group by all),
{name}_tot as (
  select owner, fund, pool, cast(sum(gross) * 100 as hugeint) as t from {name}_acc group by all),
{name}_q as (
  select c.*, p.t, abs(c.a) // abs(p.t) as ip, abs(c.a) % abs(p.t) as r
  from {name}_acc c join {name}_tot p using (owner, fund, pool)
  where p.t is not null and p.t <> 0 and c.a is not null),
{name}_q2 as (
  select *, (r * {_E14}) // abs(t) as h, (r * {_E14}) % abs(t) as r2 from {name}_q),
{name}_n as (
  select owner, fund, pool, AccountSegmentID,
    sign(a) * sign(t) * (((ip * {_E28} + h * {_E14} + (2 * r2 * {_E14} + abs(t)) // (2 * abs(t)))
                          + cast(5000000000 as hugeint)) // cast(10000000000 as hugeint)) as n
  from {name}_q2),
{name}_ep0 as (
  select c.owner, c.fund, c.pool, c.AccountSegmentID, c.gross, n.n
  from {name}_acc c left join {name}_n n using (owner, fund, pool, AccountSegmentID)),
{name}_hold as (
  select owner, fund, pool, AccountSegmentID as holder,
         cast(1000000000000000000 as hugeint) - s as miss from (
    select *, row_number() over (partition by owner, fund, pool order by n desc, AccountSegmentID) rn,
           sum(n) over (partition by owner, fund, pool) s
    from {name}_ep0 where n is not null) where rn = 1),
{name}_ep as (
  select e.owner, e.fund, e.pool, e.AccountSegmentID, e.gross,
         case when h.holder is not null then e.n + h.miss else e.n end as n
  from {name}_ep0 e left join {name}_hold h
    on e.owner = h.owner and e.fund = h.fund and e.pool = h.pool and e.AccountSegmentID = h.holder),
{name}_lines as (
  select owner, fund, lower(AllocationClass) as cls, AllocationClassCode as code, LedgerAccount as ledger,
         sum(round(round(coalesce({amount}, 0), 8), 6)) as amount
  from pr join ready using (owner, fund) where {pl_filter}
  group by all),
{name}_pieces as (
  select e.owner, e.fund, e.pool, lower(e.pool) as cls, l.code, coalesce(l.ledger, '0') as ledger,
         e.AccountSegmentID, e.gross, e.n, l.amount, l.ledger is not null as has_line,
         case when l.ledger is null or e.n is null then 0
           else sign(cast(round(l.amount, 2) * 100 as hugeint) * e.n)
                * ((abs(cast(round(l.amount, 2) * 100 as hugeint) * e.n) + cast(50000000 as hugeint))
                   // cast(100000000 as hugeint)) end as act
  from {name}_ep e left join {name}_lines l
    on e.owner = l.owner and e.fund = l.fund and lower(e.pool) = l.cls),
{name}_ranked as (
  select *,
    case when has_line then row_number() over (partition by owner, fund, cls, code, ledger, has_line
                                                order by act desc, AccountSegmentID, pool) end as rk,
    case when has_line then cast(amount * 1000000 as hugeint) * 1000000
                            - sum(act) over (partition by owner, fund, cls, code, ledger, has_line) end as diff
  from {name}_pieces),
{name}_out as (
  select owner, fund, {run} as alloc_type, pool, cls as AllocationClass, code as AllocationClassCode,
    AccountSegmentID, cast(gross as decimal(25,2)) as AdjustedBeginningGross,
    case when n is null then null
         else cast(cast(n as decimal(38,0)) * cast('0.000000000000000001' as decimal(18,18)) as decimal(38,18))
    end as EP,
    ledger as LedgerAccount,
    cast(cast(case when rk = 1 then act + diff else act end as decimal(38,0))
         * cast('0.000000000001' as decimal(12,12)) as decimal(24,12)) as AllocatedPL,
    cast(cast(act as decimal(38,0)) * cast('0.000000000001' as decimal(12,12)) as decimal(24,12)) as actual
  from {name}_ranked)
"""


_M = _scope_v1("m", "0", "true", "Amount", "true")
_O = _scope_v1("o", "1", "TrancheTag = 1", "Amount1", "coalesce(Amount1, 0) <> 0")
_F = _scope_v1("f", "2", "TrancheTag = 2", "Amount2", "coalesce(Amount2, 0) <> 0")

V1_ALLOCATION_SQL = (
    "with" + CURRENT + "," + _M
    + """
select owner, fund, pool, AllocationClass, AllocationClassCode, AccountSegmentID, AdjustedBeginningGross, EP,
  LedgerAccount, AllocatedPL, actual from m_out
"""
)

_V1_DETAIL = (
    "with" + CURRENT + "," + _M + "," + _O + "," + _F
    + """, t3 as (select * from m_out union all select * from o_out union all select * from f_out),
cd as (
select m.owner, m.fund, m.pool, m.AllocationClass, m.AllocationClassCode, m.LedgerAccount, m.AccountSegmentID,
  m.EP as MasterEP, o.EP as OnshoreEP, f.EP as OffshoreEP,
  cast(coalesce(m.AllocatedPL, 0) as decimal(24,12)) as MasterAllocatedPL,
  cast(coalesce(o.AllocatedPL, 0) as decimal(24,12)) as OnShoreAllocatedPL,
  cast(coalesce(f.AllocatedPL, 0) as decimal(24,12)) as OffShoreAllocatedPL,
  cast(coalesce(m.AllocatedPL, 0) + coalesce(o.AllocatedPL, 0) + coalesce(f.AllocatedPL, 0) as decimal(25,12))
    as TotalAllocatedPL
from t3 m
left join t3 o on o.alloc_type = 1 and o.owner = m.owner and o.fund = m.fund and o.pool = m.pool
  and o.LedgerAccount = m.LedgerAccount and o.AccountSegmentID = m.AccountSegmentID
  and o.AllocationClassCode = m.AllocationClassCode
left join t3 f on f.alloc_type = 2 and f.owner = m.owner and f.fund = m.fund and f.pool = m.pool
  and f.LedgerAccount = m.LedgerAccount and f.AccountSegmentID = m.AccountSegmentID
  and f.AllocationClassCode = m.AllocationClassCode
where m.alloc_type = 0)
"""
)

V1_COMBINED_DETAIL_SQL = _V1_DETAIL + "select * from cd"

V1_COMBINED_PL_SQL = (
    _V1_DETAIL
    + """
select owner, fund, AllocationClass, AllocationClassCode, LedgerAccount,
  cast(sum(MasterAllocatedPL) as decimal(34,12)) as MasterPNL,
  cast(sum(OnShoreAllocatedPL) as decimal(34,12)) as OnshorePNL,
  cast(sum(OffShoreAllocatedPL) as decimal(34,12)) as offshorePNL
from cd group by all
"""
)

V1_COMBINED_SUMMARY_SQL = (
    _V1_DETAIL
    + """
select owner, fund, AllocationClass, AllocationClassCode, AccountSegmentID,
  cast(sum(MasterAllocatedPL) as decimal(34,12)) as MasterAllocatedPL,
  cast(sum(OnShoreAllocatedPL) as decimal(34,12)) as OnShoreAllocatedPL,
  cast(sum(OffShoreAllocatedPL) as decimal(34,12)) as OffShoreAllocatedPL,
  cast(sum(TotalAllocatedPL) as decimal(35,12)) as TotalAllocatedPL
from cd group by all
"""
)

LEGACY_SQL = {
}
