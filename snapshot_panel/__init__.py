"""snapshot_panel: longitudinal panels from dated snapshots of administrative data.

Composable DataFrame -> DataFrame operators for catalog matching, page
ingest, schema drift, key and value cleaning, bridged roll-ups and lag
features, plus the home health preset that links agency ownership to quality
ratings.
"""
