"""motionlake: a Spark-native curation pipeline for step-trainer sensor data.

Customer, accelerometer and step-trainer feeds land as JSON Lines. The
library filters them by research consent, links readings to customers and
devices, aligns the two sensor feeds on time, and publishes trusted and
curated tables that are readable by path and by catalog name. Everything is
expressed with the DataFrame, SQL and Structured Streaming APIs.
"""

from motionlake.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER

__all__ = ["ACCELEROMETER", "CUSTOMER", "STEP_TRAINER"]
