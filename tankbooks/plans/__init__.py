"""Ready-made jobs: each report and posting job wired from a folder of tables."""
