"""leakwise: find where a manufacturing operation loses money, as Spark jobs.

Subpackages: `sources` (readers and writers), `functions` (column helpers and ranking),
`operators` (DataFrame -> DataFrame steps), `plans` (jobs over a folder of tables) and
`streaming` (Structured Streaming jobs).
"""
