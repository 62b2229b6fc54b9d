"""Pages written by hand for the tests, in layouts that the labeller isn't trained on, each with its main text."""

BARE = (
    "<html><body><h1>Growing beans on a balcony</h1><p>Beans need light, water and something to climb on.</p>"
    "<p>Put two seeds in each pot and keep the soil damp until they show.</p><p>After six weeks the first pods can be picked.</p></body></html>",
    ["Growing beans on a balcony", "Beans need light, water and something to climb on.", "Put two seeds in each pot and keep the soil damp until they show.", "After six weeks the first pods can be picked."],
)
WIKI = (
    """<html><body class="skin-vector"><div id="mw-navigation"><ul><li><a href="/">Main page</a><li><a href="/r">Random page</a><li><a href="/h">Help</a></ul></div>
    <div id="content" class="mw-body"><h1 id="firstHeading">Tidal mill</h1><div id="bodyContent" class="mw-body-content">
    <p>A <b>tidal mill</b> is a <a href="/w">water mill</a> driven by the rise and fall of the tide.</p>
    <p>A dam with a sluice is built across an inlet, and the basin fills as the tide comes in. The water is let out through the wheel when the tide is low enough.</p>
    <h2>History</h2><p>The oldest known mills of this kind stood on the coast of Ireland in the seventh century.</p></div></div>
    <div id="footer"><ul><li>This page was last edited in May.<li><a href="/p">Privacy policy</a></ul></div></body></html>""",
    ["Tidal mill", "A tidal mill is a water mill driven by the rise and fall of the tide.",
     "A dam with a sluice is built across an inlet, and the basin fills as the tide comes in. The water is let out through the wheel when the tide is low enough.",
     "History", "The oldest known mills of this kind stood on the coast of Ireland in the seventh century."],
)
BLOG = (
    """<html><body><header><a href="/">Small hours</a></header><nav><a href="/a">Archive</a> <a href="/b">About</a></nav>
    <div class="h-entry hentry"><h2 class="p-name">Why I stopped fixing clocks</h2><div class="e-content"><p>For eleven years people brought me their grandmothers' clocks.</p>
    <p>Most of them were not broken. They had been wound too tightly, or not at all, and nobody had dared to open the back and look.</p><p>Then one day nobody came.</p></div></div>
    <div class="comments"><h3>2 comments</h3><p>Anna: I loved this, thank you for writing it down.</p><p>Tom: My clock is still running.</p></div>
    <footer>&copy; 2023 Small hours</footer></body></html>""",
    ["Why I stopped fixing clocks", "For eleven years people brought me their grandmothers' clocks.",
     "Most of them were not broken. They had been wound too tightly, or not at all, and nobody had dared to open the back and look.", "Then one day nobody came."],
)
MANUAL = (
    """<html><body><div class="toc"><ul><li><a href="#1">Install</a></li><li><a href="#2">Configure</a></li><li><a href="#3">Upgrade</a></li></ul></div>
    <div class="sect1"><h1>Setting up the pump</h1><p>Close the main valve before you begin, and keep it closed until step four.</p>
    <p>The pump stands upright on a level floor. Fasten it with the four bolts that came with it.</p><pre>pumpctl --start --pressure 3</pre>
    <p>If the red lamp stays on, there is air in the pipe: open the screw at the top until water comes out.</p></div></body></html>""",
    ["Setting up the pump", "Close the main valve before you begin, and keep it closed until step four.",
     "The pump stands upright on a level floor. Fasten it with the four bolts that came with it.", "pumpctl --start --pressure 3",
     "If the red lamp stays on, there is air in the pipe: open the screw at the top until water comes out."],
)
