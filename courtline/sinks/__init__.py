"""Writers of the keyed tables and exports, with the key and parent checks a database would do."""
