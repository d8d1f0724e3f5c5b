SELECT * FROM company_movements
