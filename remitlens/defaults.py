"""Default parameters. Every job that uses one also takes it as an argument."""

from datetime import date

# The first day of the sparse tail period. Earlier days are the main period.
CUTOFF = date(2022, 9, 11)
# Number of ntile buckets per group. The first is the top cohort, so 100 means the top 1%.
TILES = 100
# Rows in the development sample.
SAMPLE_SIZE = 1_000_000
# Data lines per chunk. The incremental load accepts or rejects each chunk as a whole.
CHUNK_SIZE = 50_000
# Rows per insert into a relational database.
INSERT_BATCH_SIZE = 5_000
# Maximum concurrent connections to a relational database.
CONNECTIONS = 8
# Target data file size for compaction.
TARGET_FILE_BYTES = 256 << 20
