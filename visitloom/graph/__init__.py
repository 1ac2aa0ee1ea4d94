"""Graph algorithms built on joins and aggregates. Iteration state is stored in the shared checkpoint directory."""
