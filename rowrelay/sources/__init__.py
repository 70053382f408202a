"""Message sources: brokers, directories and stored topics."""
