"""Column helpers shared by the operators: statistics bundles, event specs, ordered scans."""
