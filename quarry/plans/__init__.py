"""The jobs: warehouse marts, flight reports, taxi trips and models."""
