"""End-to-end plans: candidate selection, geocoding passes, reports and checks."""
