"""Reports and audits covering the fleet, users, rentals and feed data quality."""
