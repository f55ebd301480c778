"""phonelake: load exported phone records into Parquet tables and query them with Spark.

The package turns raw landing rows (one table per export layout, every cell still text) into
seven stored tables -- contacts, locations, installedapps, keylogs, sms_messages, chat_messages
and calls -- and answers listings, threads, searches, reports and data-quality questions over
them. Every job is DataFrame code; nothing passes whole tables through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
