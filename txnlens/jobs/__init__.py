"""Multi-step batch jobs. Jobs that produce tables publish them under an output directory."""
