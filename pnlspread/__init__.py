"""Fund P&L allocation on Spark.

Spreads ledger profit and loss over the investor accounts of each allocation
class by their exact share of the class capital, repairs rounding so the parts
add up to the ledger, and serves the combined reports built on top, for every
dataset (owner, fund) and scope (Master, Onshore, Offshore) in one Spark plan.

Subpackages:

* ``sources``   - upload log, sheet rows, workbook decoding, result sinks
* ``functions`` - exact decimal arithmetic and text helpers (Column -> Column)
* ``operators`` - shares, allocation, combined reports, checks, history
* ``plans``     - ready-made plans over a folder of tables, and write jobs
* ``streaming`` - Structured Streaming upkeep of current sheets and results
"""

__version__ = "0.1.0"
