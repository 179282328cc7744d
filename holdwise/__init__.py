"""holdwise: institutional holdings and ownership analytics on Spark.

The package turns raw 13F filer and fund holdings reports into a quarterly
institution x security panel (latest report per quarter, valuation, cleaning,
gap filling, roll-up to institutions, source precedence and a 100% ownership
cap), then derives portfolio characteristics and security- and firm-level
ownership panels.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's own relational operators.
"""

from holdwise.config import Settings

__all__ = ["Settings"]
