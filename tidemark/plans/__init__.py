"""Building blocks for scalable query plans: checkpoints, size-aware joins and balanced partitioning."""
