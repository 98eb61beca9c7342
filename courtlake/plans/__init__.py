"""Jobs: the derived tables of a landing root, load jobs and the view
catalogue."""

from courtlake.plans.league import League

__all__ = ["League"]
