"""Rack locations: staged deliveries and the master table of each site's current locations."""
