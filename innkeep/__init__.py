"""innkeep: validate and summarise hotel stays with Spark.

The library reads hotel bookings and a hotel directory published as JSON
messages on a topic, works out the length of every stay, separates the stays
the business calls invalid (2 to 29 days) from the valid ones, reports on both
with the hotel's details, and stores the valid bookings partitioned by
check-in year.  Every step is a function from DataFrame to DataFrame built on
Spark's own expressions, so Catalyst plans and distributes all of the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
