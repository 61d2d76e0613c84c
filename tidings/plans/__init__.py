"""Named end-to-end jobs over a folder of input tables.

Every function here takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns the job's result as a DataFrame (lazily where
possible). Streaming jobs run to completion over the records present
(``availableNow``) and return what they wrote.
"""
