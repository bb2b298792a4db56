"""End-to-end jobs: reports, repair, loading and storage layouts."""
