"""Query plans: functions of (spark, folder) that read the tables and return a DataFrame."""
