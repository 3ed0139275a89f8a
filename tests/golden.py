"""A hand-written listing page with four cards, and the rows each layer must hold for it.

The markup is invented for the tests; it follows the listing layout (div.box-producto cards with
data attributes, h3.nombre, div.autor, div.metas, optional div.descuento-v2 and del).
"""

RUN_ID = "20260719_191544"

PAGE = """<html><body>
<div class="box-producto-banner">not a card</div>
<div class="item box-producto" data-id_producto="101" data-precio="12990">
  <a href="/101"><img src="a.jpg"><h3 class="nombre">  Mar &amp; Sol </h3></a>
  <div class="autor">Ana Núñez</div>
  <div class="metas">Planeta, 2021, 1ra edición, Tapa Blanda, Nuevo</div>
  <div><div class="descuento-v2">30% dcto</div><del>$ 18.550</del></div>
</div>
<div class="box-producto" data-id_producto="102" data-precio="$ 8.500">
  <h3 class="nombre">El <b>Viento</b><!-- promo --></h3>
  <div class="autor">ANA NÚÑEZ</div>
  <div class="metas">PLANETA, Tapa Dura, Usado</div>
</div>
<div class="box-producto" data-id_producto="101" data-precio="11990">
  <h3 class="nombre">Mar y Sol</h3>
  <div class="autor">Luis Soto</div>
  <div class="metas">Alba , 2019, 2 Edición, Rústica con Solapas, Como nuevo</div>
  <div class="descuento-v2">-30%</div><del>agotado</del>
</div>
<div class="box-producto" data-id_producto="103" data-precio="5000">
  <h3 class="nombre">Sin Sello</h3>
  <div class="autor">Luis Soto</div><div class="autor">Otra Persona</div>
  <div class="metas">, 2020, Nuevo</div>
  <div class="descuento-v2"></div>
</div>
</body></html>"""

BRONZE = [
    (1, "101", "Mar & Sol", "Ana Núñez", "Planeta, 2021, 1ra edición, Tapa Blanda, Nuevo", "30% dcto", "12990",
     "$ 18.550"),
    (2, "102", "El Viento", "ANA NÚÑEZ", "PLANETA, Tapa Dura, Usado", None, "$ 8.500", None),
    (3, "101", "Mar y Sol", "Luis Soto", "Alba , 2019, 2 Edición, Rústica con Solapas, Como nuevo", "-30%", "11990",
     "agotado"),
    (4, "103", "Sin Sello", "Luis Soto", ", 2020, Nuevo", "", "5000", None),
]

# rank, publisher, pub_year, edition, item_condition, binding, price, discount_pct, list_price
SILVER = [
    (1, "Planeta", 2021, "1ra edición", "Nuevo", "Tapa Blanda", 12990, 30, 18550),
    (2, "PLANETA", 0, "n/a", "Usado", "Tapa Dura", 8500, 0, 0),
    (3, "Alba", 2019, "n/a", "Como nuevo", "Rústica con Solapas", 11990, 0, 0),
    (4, None, 2020, "n/a", "Nuevo", "n/a", 5000, 0, 0),
]

DIM_PUBLISHER = {(682052835710185038, "Planeta"), (526634779465540476, "Alba"), (-1, None)}
DIM_AUTHOR = {(1141657945924218943, "Ana Núñez"), (1007324342876577581, "Luis Soto")}
DIM_BOOK = {
    ("101", "Mar & Sol", 1141657945924218943, 682052835710185038),
    ("102", "El Viento", 1141657945924218943, 682052835710185038),
    ("103", "Sin Sello", 1007324342876577581, None),
}
FACT = {("101", 1), ("102", 2), ("103", 4)}
