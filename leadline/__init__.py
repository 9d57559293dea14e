"""leadline: contact-list preparation and sales-operations analytics on PySpark.

The package turns call-centre exports (dialer calls, chat tickets, lead sheets,
purchases, subscriptions, applicants) into outreach lists and reports:

* ``functions`` -- ``Column`` builders: phone and e-mail normalisation, dates,
  and first-match rule lists (cooldowns, channels, areas).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: contact history
  windows, suppression joins, batching, reports, audiences.
* ``sources`` -- readers and writers: Parquet tables, JDBC, delimited files,
  mailing folders, workbooks, named batch files, partitioned audiences.
* ``plans`` -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the history jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
