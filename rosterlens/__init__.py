"""rosterlens: workforce-roster analytics on Spark.

Measures staffing gaps, overtime and its cost, absenteeism, patient workload
and reliance on contract staff over a hospital roster, compares and correlates
them across departments, and loads, profiles, audits, corrects and exports
the roster tables. Every report is a lazy DataFrame plan.
"""

from rosterlens.model import Roster

__all__ = ["Roster"]
