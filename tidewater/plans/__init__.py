"""The jobs: rental reports, the retail lake, food statistics, flower models and text statistics."""
