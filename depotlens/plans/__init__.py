"""One function per report or job. Each takes ``(spark, root)``, where ``root``
is the folder holding the stored tables, plus keyword parameters with
defaults, and returns a DataFrame. Jobs that store results write under
``out_dir`` (a fresh folder under ``spark.checkpoint.dir`` when omitted)."""
