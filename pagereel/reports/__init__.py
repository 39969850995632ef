"""Read-only audits and analyses of the pulls, the landing area and the catalogue."""
