"""tessera: Spark DataFrame jobs for text, link-graph and recommendation work.

The package is organised by role:

* ``tessera.sources``   typed readers for tables and raw files, and the sinks that write results;
* ``tessera.functions`` reusable column expressions (tokenisers, hashes, punctuation marks);
* ``tessera.operators`` DataFrame -> DataFrame operators (ratings hygiene, user kNN, k-means,
  text profiles, TF-IDF, wiki link graphs, PageRank, sparse matrix-vector products, sketches);
* ``tessera.plans``     end-to-end jobs, one function per named query, taking ``(spark, data_dir)``;
* ``tessera.streaming`` Structured Streaming versions of the rating and corpus jobs.
"""

__version__ = "0.1.0"
