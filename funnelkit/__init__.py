"""Sales-funnel reporting on Spark.

Counts each day's orders at three milestones (io: order entered, re: resources
ready, ps: service provisioned), splits them into core and alt product classes,
fills in idle territory, rolls the counts up the territory hierarchy, attaches
targets and publishes scorecards, leaderboards, digests and a daily export.
Every operator is a DataFrame -> DataFrame or Column -> Column function.
"""

from funnelkit.spec import ReportSpec

# Stored job outputs live under a folder named for this version, so results and stream
# state written by another version are never read back as this version's.
__version__ = "0.1.0"

__all__ = ["ReportSpec", "__version__"]
