SELECT * FROM scaled
