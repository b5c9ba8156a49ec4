"""boardwise: a Spark warehouse and metric library for station departure boards.

Landed board polls are shredded into typed sightings, folded into one
current-state row per departure, reconciled with the published timetable and
summarised into punctuality, congestion, coverage and data-quality reports, all
as DataFrame operators and Spark jobs.
"""

__version__ = "0.1.0"
