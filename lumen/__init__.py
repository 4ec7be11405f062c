"""lumen: image, caption and chat-agent data jobs on Spark.

The package turns labelled photos, keypoint descriptors, captions, cached embeddings,
chat-agent webhook logs, uploads and tagger output into features, models and answers.
Every job is a DataFrame-in, DataFrame-out function; fitting uses ``pyspark.ml``;
per-pixel maths runs in Arrow batches inside Spark tasks.

Layout:

* ``lumen.sources``   table readers, text sinks, stage materialisation
* ``lumen.functions`` column expressions and small numpy helpers used inside tasks
* ``lumen.operators`` reusable DataFrame operators, one module per domain
* ``lumen.plans``     end-to-end jobs taking ``(spark, tables_dir)``
* ``lumen.streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
