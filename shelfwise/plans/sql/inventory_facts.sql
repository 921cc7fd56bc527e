SELECT * FROM inventory_facts
