"""crawlmap: crawl plans (XML sitemaps) for many websites at once, on Spark.

The library turns the content tables of many blog sites into sitemap entries
(``loc``, ``lastmod``, ``changefreq``, ``priority``), renders and publishes the
sitemap files, and keeps them fresh from a stream of content saves.

Layout:

* ``crawlmap.sources``   -- table schemas and loaders, site settings, sitemap reader
* ``crawlmap.functions`` -- column expressions (frequency labels, escaping, URLs)
* ``crawlmap.operators`` -- eligibility, revisions, trees, terms, statistics, URLs
* ``crawlmap.plans``     -- entry generators, ordering, rendering, publishing, monitoring
* ``crawlmap.streaming`` -- save filtering, throttling, staleness, refresh jobs
* ``crawlmap.jobs``      -- one ``(spark, tables_dir)`` function per named job
"""

DEFAULT_AS_OF = "2026-07-01"
