"""Reading and writing the network's tables and feed files."""
